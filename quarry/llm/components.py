"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, new_output_dir


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links (a, b)``: the smallest node it reaches.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    of them. Links only move towards smaller nodes and their number never grows, so groups
    become stars around their smallest node in a logarithmic number of rounds in practice.
    Rounds are stored in the shared scratch folder. Nulls and self-links take no part.
    """
    spark, root = links.sparkSession, new_output_dir(links.sparkSession, "stars")
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{root}/r0")
    before, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        step += 1
        large = materialize(large, f"{root}/l{step}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))).distinct()
        edges = materialize(small, f"{root}/r{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = spark.read.parquet(f"{root}/r{step}").select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component")).distinct()
