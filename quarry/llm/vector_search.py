"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks. In a block, every dimension has a list of the vectors sorted
by that component. For a query, all lists are read in parallel from the end that its
component favours, and every vector met is scored in full. No vector still unseen can score
more than the components at the current depth allow; once that bound is below the k-th best
score, the block is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors that one task searches, and queries that it answers, at most on average.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
FIRST_DEPTH = 32


def threshold_top_k(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query row, vector row, score`` of the ``k`` best vectors for each query, its own id apart.

    Equal scores go to the smaller id.
    """
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)  # a sorted list per dimension
    values = np.take_along_axis(np.ascontiguousarray(vectors.T), order, axis=1)
    n, out = len(vectors), []
    for number, (query, own) in enumerate(zip(queries, query_ids)):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = np.zeros(n, bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        depth, last = 0, FIRST_DEPTH
        while depth < n:
            last = min(last, n)
            met = np.zeros(n, bool)
            met[order[up, n - last:n - depth]] = True
            met[order[down, depth:last]] = True
            if last == n:
                met[:] = True  # also vectors that only a zero component would list
            new = np.flatnonzero(met & ~seen)
            seen |= met
            found = (vectors[new] if len(new) < n else vectors) @ query
            other = ids[new] != own
            best, scores = np.concatenate([best, new[other]]), np.concatenate([scores, found[other]])
            if len(best) > k:
                edge = np.partition(scores, len(scores) - k)[len(scores) - k]
                keep = scores >= edge
                best, scores = best[keep], scores[keep]
            bound = query[up] @ values[up, n - last] + query[down] @ values[down, last - 1]
            if len(best) >= k and bound < scores.min():
                break
            depth, last = last, last * 4
        top = np.lexsort((best, -scores))[:k]
        out.append((np.full(len(top), number), by_id[best[top]], scores[top]))
    return tuple(np.concatenate(part) for part in zip(*out))


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        wanted = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks()
        vectors = flat.values.to_numpy()[flat.offsets[0].as_py():flat.offsets[-1].as_py()].reshape(len(ids), -1)
        # Floating point is exact while sums stay below the mantissa; beyond, whole numbers are.
        largest = float(np.abs(vectors.astype(np.float64)).max(initial=0)) ** 2 * vectors.shape[1]
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
        vectors = vectors.astype(kind)
        q = np.flatnonzero(wanted)
        v = np.flatnonzero(~wanted)
        if not len(q) or not len(v):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        rows, found, scores = threshold_top_k(vectors[v], ids[v], vectors[q], ids[q], k)
        return pa.table({"query_id": ids[q][rows], "vec_id": ids[v][found], "score": scores.astype(np.int64)})
    return run


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best partners of each vector marked by ``is_query``.

    ``vector`` is an array of whole numbers, ``key`` an integer. The score is the inner
    product, exact as long as it fits 64 bits; ranks start at 1, and equal scores go to the
    smaller key. A vector is not its own partner, and vectors meet only those of the same
    length. Vectors that are null, empty or hold a null, and rows with a null key, take no
    part. Of rows that repeat a key, the one with the smallest vector counts. Queries with
    fewer than ``k`` partners get all. Other columns are not read.

    Queries are met with all vectors block by block: a task holds one block of vectors and
    one of queries, whatever the size of the table.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("q")) \
        .where(F.col("id").isNotNull() & F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))) \
        .groupBy("id").agg(F.min("vector").alias("vector"), F.coalesce(F.bool_or("q"), F.lit(False)).alias("q"))
    n, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, groups = -(-n // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    cells = rows.select("id", "vector", F.lit(False).alias("asks"), part(blocks).alias("b"), every(groups).alias("g")).union(
        rows.where("q").select("id", "vector", F.lit(True).alias("asks"), every(blocks).alias("b"), part(groups).alias("g")))
    found = cells.withColumn("width", F.size("vector")).groupBy("width", "b", "g") \
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
