"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns the documents it lets through. ``run`` stores every stage's
result in the shared scratch folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm import decontamination, jobs, mixing, neardup, sharding, toxicity
from quarry.session import materialize, new_output_dir, read_table


def _aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named so that no operator's results replace them, and the new names."""
    names = {c: f"own_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())), names


def _back(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(name).alias(c) for c, name in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from all labels doesn't find toxic.

    Null texts and those of white space alone stay, and repeated rows are judged alike.
    Without labels, all documents stay.
    """
    model = toxicity.train_model(docs, read_table(spark, folder, "labels"))
    own, names = _aside(docs)
    blank = ~F.coalesce(F.col(names["text"]).rlike(r"\S"), F.lit(False))
    return _back(toxicity.with_toxicity(own, model, text=names["text"]).where((F.col("toxicity") < jobs.TOXIC) | blank), names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Texts without words are in no group. Of rows that repeat a key and a text, one stays.
    """
    own, names = _aside(docs)
    return _back(neardup.drop_near_duplicates(own, key=names["doc_id"], text=names["text"]), names)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark.

    Null and empty texts hold none and stay, and so do repeated rows of clean documents.
    """
    own, names = _aside(docs)
    found = decontamination.find_benchmark_passages(own, read_table(spark, folder, "benchmark"), text=names["text"])
    return _back(found.where(F.size("hit_spans") == 0), names)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order: all once, and those of smaller sources up to twice.

    Over the whole run sources weigh alike, so the half beyond the first pass evens them
    out. Those with short documents weigh most at the start, those with long ones at the end.
    Null is a source like others. Texts without words come once, and every repeated row is a
    document of its own.
    """
    lengths = docs.groupBy("source").agg(F.avg(F.octet_length("text")).alias("length"))
    rank = F.percent_rank().over(Window.orderBy("length", "source"))
    weights = lengths.select("source", (1.5 - rank).alias("weight_start"), (0.5 + rank).alias("weight_end"))
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    plan = mixing.curriculum(whole, weights, share=1.5, max_passes=2, min_passes=1.0)
    return mixing.in_training_order(plan).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard, of eight with near equal sizes, and their place in it.

    ``docs`` is read from Parquet files, and each shard keeps the order they have there. Null
    texts count one byte, and rows that are equal in key and text share a shard. ``size``,
    ``virtual_slot``, ``shard`` and ``place`` replace columns of their names.
    """
    part, row = sharding.stored_order()
    own, names = _aside(docs.select("*", part.alias("stored part"), row.alias("stored row")))
    order = F.col(names.pop("stored part")), F.col(names.pop("stored row"))
    placed = sharding.shard_records(own, jobs.SHARDS, key=names["doc_id"], text=names["text"], order=order)
    results = ("size", "virtual_slot", "shard", "place")
    return placed.select(*(F.col(name).alias(c) for c, name in names.items() if c not in results), *results)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, root = read_table(spark, folder, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{root}/{number}")
    return docs
