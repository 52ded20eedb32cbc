"""Phrases whose words belong together, mined by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle (Brin et al., SIGMOD 1997).
Single words are counted from the first scan. A longer phrase joins as soon as the phrases
without its last and without its first word have both reached the threshold, in the middle
of a cycle if need be, and is counted for exactly one full cycle. So lengths interleave,
and counts are exact for every phrase that can reach the threshold.

Which phrases have reached it travels as a bitmap of fixed size, indexed by a hash. A hash
collision lets a phrase join early. That costs a little work and changes no count, because
bits are only ever set: a phrase still joins once and is counted for one cycle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.spans import one_space_apart, span_strings
from quarry.llm.texts import Texts, as_texts, mix, shingle_hashes, slices, split_words
from quarry.operators.joins import split_skewed_join
from quarry.session import materialize, new_output_dir

# Fewer shards rewrite the counts less often; more let phrases join earlier.
SHARDS = 2

# Bytes of text that are counted together before their counts go to Spark.
SLICE_BYTES = 4 << 20

# Bits of the shared bitmap: 16 MB at any size of the corpus.
SLOT_BITS = 27

# Bits in one value of Spark's bitmap functions.
_CHUNK = 32_768

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False

COUNTS = "lang string, phrase string, words int, slot int, n long"


def _joined(texts: Texts, salt: np.ndarray, most_words: int, now: np.ndarray, old: np.ndarray, first_cycle: bool):
    """Words of each text, and count rows of the phrases that this scan counts."""
    words = split_words(texts, _WORD, lower=True)
    data, start, end = one_space_apart(texts, words)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    piece = np.cumsum(_BREAK[texts.data])[words.start] + owner
    found, reached = [], None
    for n in range(1, most_words + 1):
        hashes = words.hash if n == 1 else shingle_hashes(words.hash, n)
        if not len(hashes):
            break
        keys = mix(hashes ^ salt[owner[:len(hashes)]])
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if n == 1:
            at = np.arange(len(keys)) if first_cycle else np.zeros(0, np.int64)
        else:
            (a, b), same = reached, piece[:len(keys)] == piece[n - 1:]
            at = np.flatnonzero(same & a[:-1] & a[1:] & ~(b[:-1] & b[1:]))
        reached = [((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).astype(bool) for bits in (now, old)]
        _, one, times = np.unique(keys[at], return_index=True, return_counts=True)
        one = at[one]
        found.append((owner[one], start[one], end[one + n - 1], np.full(len(one), n, np.int32), slots[one], times))
    return words.counts(), data, [np.concatenate(c) for c in zip(*found)] if found else None


def _scan(shared, most_words: int, first_cycle: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, old = (np.frombuffer(zlib.decompress(bits), np.uint8) for bits in shared.value)
        for batch in batches:
            langs, at = batch.column(0), 0
            salts = {x: zlib.crc32(x.encode()) * 0x9E3779B1 for x in langs.unique().to_pylist()}
            salt = np.array([salts[x] for x in langs.to_pylist()], np.uint64)
            for part in slices(as_texts(batch.column(1)), SLICE_BYTES):
                own = langs.slice(at, len(part))
                counts, data, found = _joined(part, salt[at:at + len(part)], most_words, now, old, first_cycle)
                at += len(part)
                if first_cycle:  # all words of each text, as the phrase of no words
                    none = np.zeros(len(part), np.int32)
                    yield _rows(own, pa.array([""] * len(part)), none, none, counts)
                if found:
                    owner, start, end, size, slots, times = found
                    yield _rows(own.take(pa.array(owner)), span_strings(data, start, end), size, slots, times)
    return run


def _rows(lang: pa.Array, phrase: pa.Array, words: np.ndarray, slots: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [lang, phrase, pa.array(words, pa.int32()), pa.array(slots.astype(np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "slot", "n"])


def count_phrases(docs: DataFrame, most_words: int = 4, least: int = 30, shards: int = SHARDS,
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, words, n`` for all phrases of 1 to ``most_words`` words that occur ``least`` times.

    Words are runs without spaces and tabs, in ASCII lower case, and a phrase does not cross
    punctuation or line breaks. Overlapping occurrences count. Each language has its own
    counts; a null language is ``und``. The phrase of no words counts all words of a
    language. Null texts have no words.
    """
    spark, out = docs.sparkSession, new_output_dir(docs.sparkSession, "phrases")
    docs.where(F.col(text).isNotNull()) \
        .select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")) \
        .write.partitionBy("shard").parquet(f"{out}/shards")
    stored = spark.read.schema("lang string, text string, shard int").parquet(f"{out}/shards")
    none = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    totals, bits = spark.createDataFrame([], f"{COUNTS}, since int"), [none]
    for scan in count():
        now, old = bits[scan], bits[scan - shards] if scan >= shards else none
        if scan >= shards and not (now & ~old).any():
            return totals.where((F.col("n") >= least) | (F.col("words") == 0)).select("lang", "phrase", "words", "n")
        shared = spark.sparkContext.broadcast([zlib.compress(x.tobytes(), 1) for x in (now, old)])
        counted = stored.where(F.col("shard") == scan % shards).select("lang", "text") \
            .mapInArrow(_scan(shared, most_words, scan < shards), COUNTS).withColumn("since", F.lit(scan))
        merged = totals.union(counted).groupBy("lang", "phrase").agg(
            F.min("words").alias("words"), F.min("slot").alias("slot"), F.sum("n").alias("n"), F.min("since").alias("since"))
        # A phrase that has been counted for a whole cycle and stayed below the threshold is done.
        totals = materialize(merged.where((F.col("n") >= least) | (F.col("words") == 0) | (F.col("since") > scan - shards + 1)),
                             f"{out}/{scan}")
        if scan:
            _remove(spark, f"{out}/{scan - 1}")
        place = F.col("slot") + 1
        reached = totals.where((F.col("n") >= least) & F.col("words").between(1, most_words - 1)) \
            .groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        now = now.copy()
        for r in reached.collect():  # at most one row for each 32,768 bits
            first = (r.chunk - 1) * _CHUNK // 8
            now[first:first + _CHUNK // 8] |= np.frombuffer(bytes(r.bits), np.uint8)
        bits.append(now)


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove counts that this run has stored and merged into the next ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _part(first, size):
    return F.array_join(F.slice("w", first, size), " ")


def collocations(counts: DataFrame, most: int, inside_percent: int = 80) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    ``counts`` is the result of :func:`count_phrases`. A phrase is cut in two at each word;
    a cut scores the millionths to which the phrase accounts for its parts, ``2 a / (l + r)``
    for ``a``, ``l`` and ``r`` occurrences of the phrase and its parts, and the weakest cut
    counts, the first one of several. Phrases that occur inside a longer one at least
    ``inside_percent`` of the time are left out. Returns ``lang, rank, phrase, a, l, r, n,
    score``, ranked by score, then ``a``, then the phrase; ``n`` is all words of the language.
    """
    spark, out = counts.sparkSession, new_output_dir(counts.sparkSession, "collocations")
    key = lambda phrase: F.concat("lang", F.lit("\t"), phrase)
    seen = counts.where("words > 0").select(key("phrase").alias("part"), "n")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", "words", "a", "k", key(_part(F.lit(1), F.col("k"))).alias("part"),
                key(_part(F.col("k") + 1, F.col("words"))).alias("rest"))
    cuts = split_skewed_join(materialize(cuts, f"{out}/cuts"), seen, "part").withColumnRenamed("n", "l").drop("part")
    cuts = split_skewed_join(materialize(cuts.withColumnRenamed("rest", "part"), f"{out}/left"), seen, "part").withColumnRenamed("n", "r")
    # Products may pass 64 bits, so they are decimals; the quotient is whole.
    score = F.expr("cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    best = cuts.groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    place = F.explode(F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> struct(i, m))))"))
    inner = phrases.where("words > 2").withColumn("p", place) \
        .groupBy("lang", _part(F.col("p.i"), F.col("p.m")).alias("phrase")).agg(F.max("a").alias("longer"))
    inside = F.expr(f"cast(100 as decimal(10, 0)) * cast(longer as decimal(20, 0)) >= cast({inside_percent} as decimal(10, 0)) * cast(a as decimal(20, 0))")
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    ranked = best.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False))) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    words = counts.where("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
