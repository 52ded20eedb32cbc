"""The best products of two sets of factors for every row of one, as a Spark job over both.

Each task holds one shelf of items, longest vectors first, and goes through its share of the
users. No product is larger than the two lengths multiplied, so a user is done once that falls
below the ``k``-th best score. Only the best ``k`` of a user leave a task, never all products
or longer lists for users who have seen much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items that one task holds, and how many of them travel in a row.
SHELF_ITEMS = 500_000
PACK_ITEMS = 4_096

# Users that one task serves, and the fewest parts that they are dealt into.
PART_USERS = 100_000
LEAST_PARTS = 32

# Users and items multiplied at a time.
USERS = 256
ITEMS = 4_096

# Largest error of a product of single-precision vectors, in parts of their lengths multiplied.
ROUNDING = 1e-5


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, movie_id, score``: the ``k`` best items for each user without those in ``seen``.

    ``users`` and ``items`` have ``id, features``, ``seen`` has distinct ``user_id, movie_id`` and
    names the users that are wanted. Equal scores go to the smaller ``movie_id``.
    """
    n_items, n_users = items.count(), users.count()
    shelves, parts = max(1, -(-n_items // SHELF_ITEMS)), max(LEAST_PARTS, -(-n_users // PART_USERS))
    packs = max(1, -(-n_items // (shelves * PACK_ITEMS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = F.pmod(F.xxhash64("id"), F.lit(shelves * packs)).cast("int")
    stock = items.groupBy(dealt.alias("pack")).agg(F.collect_list(F.struct("id", "features")).alias("i")) \
        .select(F.lit(None).cast("int").alias("user_id"), F.col("i.id").alias("movies"), F.flatten("i.features").alias("features"),
                (F.col("pack") % shelves).alias("shelf"), every(parts).alias("part"))
    asking = seen.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int")).groupBy("user_id").agg(F.collect_list("movie_id").alias("movies")) \
        .join(users.select(F.col("id").alias("user_id"), "features"), "user_id") \
        .select("user_id", "movies", "features", every(shelves).alias("shelf"), F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("part"))
    met = stock.unionByName(asking).repartitionById(parts * shelves, F.col("part") * shelves + F.col("shelf")) \
        .select("user_id", "movies", "features").sortWithinPartitions(F.col("user_id").isNotNull())
    found = met.mapInArrow(_search(k), "user_id int, movie_id int, score double")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "score")


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stock, shelf = [], None
        for batch in batches:
            items = batch["user_id"].null_count
            if items:
                stock.append(batch.slice(0, items))
            if items < batch.num_rows and stock:
                shelf = shelf or Shelf(np.concatenate([b["movies"].flatten().to_numpy() for b in stock]),
                                       np.concatenate([b["features"].flatten().to_numpy() for b in stock]))
                asking = batch.slice(items)
                for first in range(0, asking.num_rows, USERS):
                    some = asking.slice(first, USERS)
                    ids = some["user_id"].to_numpy()
                    seen = np.repeat(np.arange(len(ids)), some["movies"].value_lengths().to_numpy())
                    rows, movies, scores = shelf.best(some["features"].flatten().to_numpy().reshape(len(ids), -1), seen,
                                                      some["movies"].flatten().to_numpy(), k)
                    yield pa.RecordBatch.from_pydict({"user_id": ids[rows], "movie_id": movies, "score": scores.astype(np.float64)})
    return run


class Shelf:
    """Items by falling length of their vectors."""

    def __init__(self, ids: np.ndarray, features: np.ndarray):
        vectors = features.reshape(len(ids), -1)
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.by_id = np.argsort(self.ids)
        self.sorted_ids = self.ids[self.by_id]

    def best(self, users: np.ndarray, seen_by: np.ndarray, seen: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``user row, item id, score`` of the ``k`` best items for each user, those seen apart."""
        at = np.minimum(np.searchsorted(self.sorted_ids, seen), len(self.ids) - 1)
        here = self.sorted_ids[at] == seen
        at, seen_by = self.by_id[at[here]], seen_by[here]
        order = np.argsort(at)
        at, seen_by = at[order], seen_by[order]
        reach = np.linalg.norm(users, axis=1)
        edge = np.full(len(users), -np.inf)  # the k-th best score so far
        rows, items, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        for first in range(0, len(self.ids), ITEMS):
            # Where the largest product possible is below the k-th best score, nothing can follow.
            longest = reach * self.lengths[first]
            open_ = np.flatnonzero(longest * (1 + ROUNDING) >= edge)
            if not len(open_):
                break
            products = users[open_] @ self.vectors[first:first + ITEMS].T
            place = np.full(len(users), -1)
            place[open_] = np.arange(len(open_))
            known = slice(*np.searchsorted(at, (first, first + ITEMS)))
            row = place[seen_by[known]]
            products[row[row >= 0], at[known][row >= 0] - first] = -np.inf
            least = edge[open_]
            if first == 0 and products.shape[1] > k:
                least = np.partition(products, -k, axis=1)[:, -k].astype(np.float64)
            # Products are only near; what may be among the best is scored again, always alike.
            least = (least - 2 * ROUNDING * longest[open_]).astype(np.float32)
            r, c = np.nonzero(products >= np.maximum(least, np.finfo(np.float32).min)[:, None])
            r, c = open_[r], c + first
            if not len(r):
                continue
            exact = np.cumsum(users[r] * self.vectors[c], axis=1, dtype=np.float32)[:, -1]
            rows, items, scores = np.concatenate([rows, r]), np.concatenate([items, c]), np.concatenate([scores, exact])
            order = np.lexsort((self.ids[items], -scores, rows))
            rows, items, scores = rows[order], items[order], scores[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            edge[rows[rank == k - 1]] = scores[rank == k - 1]
            rows, items, scores = rows[rank < k], items[rank < k], scores[rank < k]
        return rows, self.ids[items], scores
