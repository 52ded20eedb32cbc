"""Friend lists: ``user<TAB>f1,f2,...`` adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import ascii_trim, strict_long
from quarry.session import keep


def friend_tokens(lines: DataFrame) -> DataFrame:
    """One row per non-empty comma token: ``user_id, token, friend_id`` (null when bad)."""
    tokens = lines.select(
        "user_id",
        F.explode(F.split(F.coalesce(F.col("friends"), F.lit("")), ",")).alias("raw"),
    ).select("user_id", ascii_trim(F.col("raw")).alias("token"))
    return tokens.where(F.col("token") != "").withColumn(
        "friend_id", strict_long(F.col("token"), signed=False)
    )


def parse_friend_lists(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``user_id, friends`` lines into directed listings and bad tokens.

    Returns ``(edges, bad_tokens)``. ``edges`` holds each distinct ``user_id, friend_id``
    listing over all of a member's lines, without self-listings; repeated and split lines
    merge here. ``bad_tokens`` holds ``user_id, token`` for tokens that are not an
    unsigned 64-bit integer. The de-duplication shuffles on both columns, so a member
    with millions of listings is spread over many tasks.
    """
    tokens = keep(friend_tokens(lines))
    bad = tokens.where(F.col("friend_id").isNull()).select("user_id", "token")
    edges = (
        tokens.where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
        .select("user_id", "friend_id")
        .distinct()
    )
    return edges, bad


def friend_sets(edges: DataFrame) -> DataFrame:
    """One row per member with a listing: ``user_id, friends`` sorted ascending."""
    return edges.groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friends")
    )


def split_adjacency_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``value`` lines of ``user<TAB>list`` into ``user_id, friends`` and malformed lines.

    A line needs exactly one tab and an integer before it; the list stays text.
    """
    parts = F.split(F.col("value"), "\t", -1)
    user = F.when(F.size(parts) == 2, strict_long(F.get(parts, F.lit(0))))
    rows = lines.select("value", user.alias("user_id"), F.get(parts, F.lit(1)).alias("friends"))
    return rows.where(F.col("user_id").isNotNull()).select("user_id", "friends"), rows.where(F.col("user_id").isNull()).select("value")


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed lines of ``user<TAB>list`` text files (see ``split_adjacency_lines``)."""
    return split_adjacency_lines(spark.read.text(path))[0]
