"""Importance resampling: draw the documents that look most like a target collection.

Runs of words fall into buckets by the CRC-32 of their bytes. A bucket's gain is the log
ratio of its share in the target to its share in the corpus, a document's weight is the sum
of its gains, and adding Gumbel noise to the weights makes the highest scores a sample
without replacement in proportion to importance (Xie et al., NeurIPS 2023).

A CRC is linear in its bytes: each byte adds a value that depends only on the byte and its
distance from the end, and the length adds a constant. So numpy looks up all bytes of a
slice of texts in one table and folds each span with a single XOR pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.spans import one_space_apart
from quarry.llm.texts import LETTER_OR_DIGIT, Texts, as_texts, slices, split_words, with_text_results
from quarry.session import materialize, new_output_dir

# Distances from the end that the table holds. Longer spans are folded in blocks of this size.
BLOCK = 128

# Bytes of spans that are looked up at a time.
CHUNK_BYTES = 4 << 20


def _after_zeros(state: np.ndarray, count: int) -> np.ndarray:
    """CRC registers after ``count`` more zero bytes."""
    for _ in range(count):
        state = (state >> np.uint32(8)) ^ _ONE_BYTE[state & np.uint32(0xFF)]
    return state


def _one_byte() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_ONE_BYTE = _one_byte()
_BY_DISTANCE = np.stack([_after_zeros(_ONE_BYTE, d) for d in range(BLOCK)]).ravel()
_BY_LENGTH = np.array([_after_zeros(np.array([0xFFFFFFFF], np.uint32), n)[0] for n in range(BLOCK + 1)])
# What a whole block of later bytes makes of each of the four bytes of a register.
_SKIP = [_after_zeros(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), BLOCK) for k in range(4)]


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[start[i]:end[i]]``; no span may be empty."""
    length = end - start
    before = np.cumsum(length) - length
    at = np.repeat(start - before, length) + np.arange(int(length.sum()))
    distance = (np.repeat(end - 1, length) - at) % BLOCK
    values = _BY_DISTANCE[(distance << 8) | data[at]]
    blocks = (length + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    if len(start) == int(blocks.sum()):
        edges = before
    else:
        opens = distance == BLOCK - 1
        opens[before] = True
        edges = np.flatnonzero(opens)
    folded = np.bitwise_xor.reduceat(values, edges) if len(edges) else np.zeros(0, np.uint32)
    state = _BY_LENGTH[length - (blocks - 1) * BLOCK] ^ folded[first]
    for i in range(1, int(blocks.max(initial=1))):
        long = np.flatnonzero(blocks > i)
        s = state[long]
        skipped = _SKIP[0][s & 0xFF] ^ _SKIP[1][(s >> 8) & 0xFF] ^ _SKIP[2][(s >> 16) & 0xFF] ^ _SKIP[3][s >> 24]
        state[long] = skipped ^ folded[first[long] + i]
    return state ^ np.uint32(0xFFFFFFFF)


def _features(texts: Texts, most_words: int, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and its features in chunks: the text and the bucket of each."""
    words = split_words(texts, LETTER_OR_DIGIT, lower=True)
    counts = words.counts()
    data, start, end = one_space_apart(texts, words)
    owner = np.repeat(np.arange(len(texts)), counts)

    def chunks():
        for more in range(most_words):
            whole = np.flatnonzero(owner[:len(owner) - more] == owner[more:]) if more else np.arange(len(owner))
            size = np.cumsum(end[whole + more] - start[whole])
            cuts = np.searchsorted(size, np.arange(CHUNK_BYTES, int(size[-1]) if len(size) else 0, CHUNK_BYTES))
            for part in np.split(whole, np.unique(cuts)):
                if len(part):
                    yield owner[part], crc32_spans(data, start[part], end[part + more]) % buckets
    return counts, chunks()


def bucket_counts(docs: DataFrame, text: str = "text", most_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(as_texts(batch.column(0))):
                for _, found in _features(part, most_words, buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in rows.collect():  # one row per bucket
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``corpus``, rounded down.

    Shares are smoothed by one more feature in every bucket.
    """
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_corpus + buckets) / ((s + 1.0) * (in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", most_words: int = 1,
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all features.

    A feature is a run of 1 to ``most_words`` words (letters, digits and non-ASCII
    characters, in ASCII lower case); repeats count. Texts that are null or without words
    have none, and weight 0. ``keep`` names the columns to pass on (all by default); input
    columns with the names of results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def prepare():
        own = shared.value

        def compute(texts: Texts) -> list:
            counts, chunks = _features(texts, most_words, len(own))
            features, weight = np.zeros(len(texts)), np.zeros(len(texts))
            for owner, bucket in chunks:
                features += np.bincount(owner, minlength=len(texts))
                weight += np.bincount(owner, own[bucket], len(texts))
            return [pa.array(counts.astype(np.int64)), pa.array(features.astype(np.int64)), pa.array(weight.astype(np.int64))]
        return compute

    return with_text_results(docs, text, "n_words long, n_features long, weight long", prepare, keep)


def draw(weighted: DataFrame, percent: int, least_words: int = 0, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``weighted`` with ``score``, and with ``rank`` for the documents drawn.

    ``score`` is the weight plus Gumbel noise from a hash of ``seed`` and the key, so reruns
    agree; a null key counts as empty. Of the documents with at least ``least_words`` words,
    ``percent`` in a hundred (rounded down) with the highest scores get ranks 1, 2, 3 and so
    on, ties by smaller key, null last. Rows that repeat a key are documents of their own.

    Rows are range-sorted, and each sorted part adds the number of rows before it, so no
    task ranks them all. Input columns with the names of results are replaced.
    """
    spark, out = weighted.sparkSession, new_output_dir(weighted.sparkSession, "importance")
    columns = [c for c in weighted.columns if c not in ("score", "rank")]
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(weighted.select(
        *columns, (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("long").alias("score"),
        (F.col("n_words") >= least_words).alias("_in"), F.monotonically_increasing_id().alias("_row")), f"{out}/scored")
    drawn = scored.where("_in").count() * percent // 100
    order = [F.desc("_in"), F.desc("score"), F.asc_nulls_last(key), F.asc("_row")]
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()).drop("_row"), f"{out}/placed")
    # The id counts up within a partition and has the partition's number above its 33rd bit.
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(parts), "_part") \
        .select(*columns, "score", F.when(F.col("_in") & (rank <= drawn), rank).alias("rank"))
