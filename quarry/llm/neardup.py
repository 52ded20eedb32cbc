"""Near-duplicate groups by min-max hashing.

Each text's shingles go through a number of hash permutations, and a text's signature keeps
both the smallest and the largest value under each. Both ends agree between two texts with
a probability equal to their Jaccard similarity, so the signature costs half the hash
evaluations of plain minimum hashing. Texts that agree in a whole band of the signature
become candidates, and their full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import component_labels
from quarry.llm.texts import NOT_SPACE, Texts, as_texts, mix, shingle_hashes, slices, split_words, with_text_results
from quarry.operators.joins import split_skewed_join
from quarry.session import materialize, new_output_dir

# 40 bands of 8 values: two texts with similarity 0.8 miss every band with a chance of
# 0.06 %, and with similarity 0.85 of 0.0003 %.
BANDS = 40
BAND_VALUES = 8
PERMUTATIONS = BANDS * BAND_VALUES // 2

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)
# Which signature values form a band: shuffled, so a band mixes minima and maxima.
_BAND_ORDER = _rng.permutation(2 * PERMUTATIONS)
_BAND_WEIGHTS = _rng.integers(1, 2**63, (BANDS, BAND_VALUES), dtype=np.uint64) | np.uint64(1)

# A bitmap flips one of 1,024 bits for each shingle. The bits in which two bitmaps differ are
# never more than the shingles in which their sets differ, so ruling out pairs by them loses none.
BITMAP_WORDS = 16


def shingle_sets(texts, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text: runs of ``size`` words, or all its words if fewer."""
    words = split_words(texts, NOT_SPACE, lower=True)
    sets = []
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        own = words.hash[lo:hi]
        sets.append(np.unique(shingle_hashes(own, min(size, len(own)))) if len(own) else own)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``2 * PERMUTATIONS`` values for each non-empty set: all minima, then all maxima."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((2 * PERMUTATIONS, len(sets)), np.uint32)
    values = np.empty_like(flat)
    for k in range(PERMUTATIONS):
        np.multiply(flat, _FACTORS[k], out=values)
        values += _SHIFTS[k]
        out[k] = np.minimum.reduceat(values, at)
        out[PERMUTATIONS + k] = np.maximum.reduceat(values, at)
    return out.T


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BITMAP_WORDS`` 64-bit words for each set: the parity of its shingles on each bit."""
    bits = 64 * BITMAP_WORDS
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate(sets) >> np.uint64(20)).astype(np.int64) % bits
    flips = np.zeros(len(sets) * bits, np.uint8)
    np.add.at(flips, owner * bits + place, 1)
    return np.packbits(flips.reshape(len(sets), bits) & 1, axis=1).view(np.uint64)


def _describe(size: int):
    def prepare():
        def compute(texts):
            sets = shingle_sets(texts, size)
            n = np.array([len(s) for s in sets])
            full = np.flatnonzero(n)
            set_id = np.zeros((len(sets), 2), np.uint64)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            bitmap = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
            if len(full):
                filled = [sets[i] for i in full]
                at = np.concatenate([[0], np.cumsum(n[full])[:-1]])
                flat = np.concatenate(filled)
                set_id[full, 0] = np.add.reduceat(flat, at)
                set_id[full, 1] = np.add.reduceat(mix(flat), at)
                sig = signatures(filled)
                banded = sig[:, _BAND_ORDER].reshape(len(full), BANDS, BAND_VALUES).astype(np.uint64)
                bands[full] = mix((banded * _BAND_WEIGHTS).sum(axis=2, dtype=np.uint64))
                bitmap[full] = bitmaps(filled)
            lists = lambda a: pa.FixedSizeListArray.from_arrays(pa.array(a.view(np.int64).ravel()), a.shape[1])
            return [pa.array(n), *(pa.array(set_id.view(np.int64)[:, i]) for i in (0, 1)),
                    lists(bands).cast(pa.list_(pa.int64())), lists(bitmap).cast(pa.list_(pa.int64()))]
        return compute
    return prepare


def _similar(percent: int, size: int):
    """Keep the pairs whose full shingle sets reach the similarity."""
    def run(batches):
        for batch in batches:
            first = batch.column(0).to_numpy(zero_copy_only=False)
            left, right = (as_texts(batch.column(i)) for i in (2, 3))
            keep, last, a = [], None, None
            for part in slices(right):
                for b in shingle_sets(part, size):
                    i = len(keep)
                    if last != first[i]:  # the join leaves pairs with the same first text together
                        lo, hi = left.offsets[i:i + 2]
                        last, a = first[i], shingle_sets(Texts(left.data[lo:hi], np.array([0, hi - lo])), size)[0]
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The ``pairs (a, b)`` of set ids whose texts are similar enough."""
    left = texts.select(F.col("set_no").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_no").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_similar(percent, size), "a long, b long")


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with ``first``: whether a row has its group's smallest key and, with it, text hash."""
    root = new_output_dir(docs.sparkSession, "neardup")
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    own = own.withColumn("text_hash", F.xxhash64("text"))
    described = materialize(
        with_text_results(own, "text", "n long, h1 long, h2 long, bands array<long>, bitmap array<long>",
                          _describe(shingle_words), keep=["id", "text_hash"]),
        f"{root}/described")
    # One row per distinct set, with the smallest document that has it.
    distinct = described.where("n > 0 and id is not null").groupBy("h1", "h2").agg(
        F.min_by(F.struct("id", "text_hash", "n", "bands", "bitmap"), F.struct("id", "text_hash")).alias("s"))
    sets = materialize(distinct.select("h1", "h2", F.monotonically_increasing_id().alias("set_no"), "s.*"), f"{root}/sets")
    about = sets.select("set_no", "n", *(F.col("bitmap")[i].alias(f"k{i}") for i in range(BITMAP_WORDS)))

    entries = sets.select("set_no", F.posexplode("bands").alias("band", "value")) \
        .select("set_no", F.xxhash64("band", "value").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("set_no").alias("low"), F.max("set_no").alias("high")).where("low < high")
    members = materialize(entries.join(shared.select("bucket", "low"), "bucket"), f"{root}/members")
    in_pairs = sets.select("set_no", "id", "text_hash").join(members.select("set_no").distinct(), "set_no")
    texts = materialize(own.join(in_pairs, ["id", "text_hash"]).select("set_no", "text").dropDuplicates(["set_no"]),
                        f"{root}/texts")

    # Each set against the smallest of each of its buckets.
    to_first = members.where("set_no > low").select(F.col("low").alias("a_set_no"), F.col("set_no").alias("b_set_no")).distinct()
    stars = to_first.join(_named(about, "b"), "b_set_no").join(_named(about, "a"), "a_set_no").where(_likely(percent))
    stars = materialize(stars.select(F.col("a_set_no").alias("a"), F.col("b_set_no").alias("b")), f"{root}/stars")
    links = materialize(_confirmed(stars, texts, percent, shingle_words), f"{root}/links")
    labels = materialize(component_labels(links), f"{root}/labels")

    # Sets that are still apart from their bucket's smallest, against all of other groups.
    group_of = lambda column, name: labels.select(F.col("node").alias(column), F.col("component").alias(name))
    grouped = members.join(group_of("set_no", "c"), "set_no", "left").join(group_of("low", "c_low"), "low", "left") \
        .select("bucket", "set_no", F.coalesce("c", "set_no").alias("c"), F.coalesce("c_low", "low").alias("c_low"))
    apart = materialize(grouped.where("c <> c_low").select("bucket", "set_no", "c").join(about, "set_no"), f"{root}/apart")
    firsts = grouped.where("c = c_low").select("bucket", "set_no", "c") \
        .join(apart.select("bucket").distinct(), "bucket").join(about, "set_no")
    left = _named(apart, "a")
    compare = lambda right, also: left.join(_named(right, "b"), (F.col("a_bucket") == F.col("b_bucket")) & also & _likely(percent)) \
        .select(F.least("a_set_no", "b_set_no").alias("a"), F.greatest("a_set_no", "b_set_no").alias("b"))
    across = compare(apart, (F.col("a_set_no") < F.col("b_set_no")) & (F.col("a_c") != F.col("b_c"))).union(
        compare(firsts, F.lit(True))).distinct().join(stars, ["a", "b"], "left_anti")
    more = materialize(_confirmed(across, texts, percent, shingle_words), f"{root}/more")
    if more.limit(1).count():
        labels = materialize(component_labels(links.union(more)), f"{root}/all-labels")

    joined = sets.select("h1", "h2", "set_no", "id", "text_hash").join(group_of("set_no", "c"), "set_no", "left") \
        .select("h1", "h2", "id", "text_hash", F.coalesce("c", "set_no").alias("c"))
    joined = materialize(joined, f"{root}/joined")
    names = joined.groupBy("c").agg(F.min(F.struct("id", "text_hash")).alias("least")) \
        .select("c", F.col("least.id").alias("component_id"), F.col("least.text_hash").alias("first_hash"))
    groups = split_skewed_join(joined.drop("text_hash"), names, "c").select("h1", "h2", "component_id", "first_hash")
    found = described.select("id", "n", "h1", "h2", "text_hash").join(groups, ["h1", "h2"], "left")
    group = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                        F.when(F.col("id").isNotNull(), group).alias("component_id"),
                        F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"), "text_hash",
                        F.coalesce((F.col("id") == group) & (F.col("text_hash") == F.col("first_hash")), F.lit(True)).alias("first"))

def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id, kept, text_hash``: the near-duplicate group of every document.

    Two documents are linked when their sets of ``shingle_words``-word shingles (ASCII
    letters lower-cased) have a Jaccard similarity of at least ``percent`` / 100; groups
    are what links connect, named by their smallest key, whose document is kept. A text
    with fewer words is one shingle; a text without words, or null, has none and is alone.
    ``key`` is an integer. Rows with a null key get a null group and are kept; rows that
    repeat a key are documents of their own, told apart by ``text_hash``. Other columns are
    not read.

    Documents with equal sets meet first and go on as one. In each bucket of a band, every
    set is compared with the bucket's smallest; what that links is one group already, and
    only sets of different groups are compared with each other, through their bitmaps and then
    their full texts. So a group of any number of copies costs work in proportion to its size,
    and no bucket is cut short.
    """
    return _grouped(docs, key, text, shingle_words, percent).drop("first")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    Where rows of a group share that key, the smallest ``text_hash`` decides. Of rows that
    are equal in key and text, one stays. See ``near_duplicates`` for the rest.
    """
    groups = _grouped(docs, key, text, shingle_words, percent)
    dropped = groups.where("not first").select(F.col(key).alias("_k"), F.col("text_hash").alias("_h")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64(F.col(text).cast("string")))
    stay = hashed.join(dropped, (F.col(key) == F.col("_k")) & (F.col("_text_hash") == F.col("_h")), "left_anti")
    return stay.dropDuplicates([key, "_text_hash"]).drop("_text_hash")


def _named(df: DataFrame, side: str) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{side}_{c}") for c in df.columns))


def _likely(percent: int) -> Column:
    """Whether two described sets can reach the similarity, by their sizes and bitmaps."""
    differing = sum((F.bit_count(F.col(f"a_k{i}").bitwiseXOR(F.col(f"b_k{i}"))) for i in range(BITMAP_WORDS)), F.lit(0))
    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    # Sets that reach the similarity differ in at most this part of both their shingles.
    return sizes & ((100 + percent) * differing <= (100 - percent) * (F.col("a_n") + F.col("b_n")))
