"""The operators over stored tables, one function per job: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm import (collocations, decontamination, hidden_markov, importance, language, mixing, neardup, sharding, substrings, toxicity,
                        url_filter, vector_search)
from quarry.session import materialize, new_output_dir, read_table

# Texts at least this likely to be toxic are rejected.
TOXIC = 0.3

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

SHARDS = 8


def _held_out(key: str, parts: int = 4) -> Column:
    """One of ``parts`` equal parts of all documents, always the same, which no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector, among all vectors."""
    vectors = read_table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding"))) \
        .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's place in the link graph."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "distrust")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~_held_out("doc_id"))
    scored = toxicity.with_toxicity(docs, toxicity.train_model(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "hit_spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by its pairs of adjacent words."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2).drop("text_hash")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a training run half as long again as the corpus takes of every document, and when.

    Sources weigh 5, 2 and 1 in turn; the heavy ones grow over the run as the light ones fade.
    The mix is stored in training order, and ``places`` are a document's row numbers there.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3
    start, end = (F.element_at(F.array(*map(F.lit, w)), turn + 1) for w in ((2.5, 2.0, 1.5), (7.5, 2.0, 0.5)))
    weights = docs.select("source").distinct().select("source", start.alias("weight_start"), end.alias("weight_end"))
    out = new_output_dir(spark, "mix")
    plan = mixing.curriculum(docs, weights, share=1.5, max_passes=2).drop("source")
    plan = materialize(plan.select("*", F.col("runs").alias("moments"), F.monotonically_increasing_id().alias("row")), f"{out}/plan")
    mix = mixing.with_places(materialize(mixing.in_training_order(plan), f"{out}/mix"))
    own = ["doc_id", "size", "source_size", "target"]
    taken = mix.groupBy("row").agg(*(F.first(c).alias(c) for c in own), F.sum("run_taken").alias("taken"), F.first("moments").alias("runs"),
                                   F.sort_array(F.collect_list("place")).alias("places"))
    left_out = plan.where(F.size("runs") == 0).select(*own, "taken", "runs", F.array().cast("array<bigint>").alias("places"))
    return taken.drop("row").unionByName(left_out)


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from labelled text outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language.learn_languages(docs.where(~_held_out("doc_id")))
    return language.with_language(docs.select("doc_id", "text"), samples, keep=["doc_id"]).select(
        "doc_id", _held_out("doc_id").alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more from earlier ones."""
    return substrings.remove_repeats(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of eight with near equal sizes, and its place there."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    checksum = F.coalesce(F.crc32(F.coalesce("text", F.lit(""))), F.lit(0)).cast("long")
    placed = sharding.shard_records(docs.withColumn("text_crc32", checksum), SHARDS, store_text=False)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def drawn_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents drawn for their likeness to the benchmark, by single words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    gains = importance.bucket_gains(importance.bucket_counts(docs), importance.bucket_counts(read_table(spark, folder, "benchmark")))
    weighted = importance.with_weights(docs, gains, keep=["doc_id"])
    return importance.draw(weighted, percent=10, least_words=20, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of 2 to 4 words of every language whose words belong together most."""
    counts = collocations.count_phrases(read_table(spark, folder, "documents"), most_words=4, least=30)
    return collocations.collocations(counts, most=2000)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every whole text by a hidden Markov model, and by word counts alone.

    Both learn from six sevenths of the documents.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", _held_out("doc_id", 7).alias("held_out"))
    vocabulary = hidden_markov.count_words(docs.where("not held_out"))
    sequences = hidden_markov.encode(docs, vocabulary, keep=["doc_id", "held_out"])
    model = hidden_markov.train(sequences.where("not held_out"), vocabulary)
    return hidden_markov.score(sequences, model, vocabulary).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
