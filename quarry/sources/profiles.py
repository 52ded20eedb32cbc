"""Member profiles: ten comma-separated fields, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import strict_long

PROFILE_FIELDS = (
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "username",
    "birth_date",
)

PROFILE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in PROFILE_FIELDS]
)


def parse_profiles(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split profile rows into complete profiles (one per member) and incomplete records.

    A record is complete when all nine text fields are non-null (empty text counts as
    present). Rows of one member are identical, so repeats collapse with a
    de-duplication on ``user_id``. Values are kept exactly as stored.
    """
    complete = F.lit(True)
    for name in PROFILE_FIELDS:
        complete = complete & F.col(name).isNotNull()
    cols = ["user_id", *PROFILE_FIELDS]
    tagged = rows.select(*cols, complete.alias("_complete"))
    profiles = tagged.where("_complete").select(*cols).dropDuplicates(["user_id"])
    incomplete = tagged.where(~F.col("_complete")).select(*cols)
    return profiles, incomplete


def split_profile_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split headerless ``value`` lines at every comma into profiles and malformed lines.

    A profile is a line's first ten parts, unchanged; empty parts count and further ones are
    ignored. Lines with fewer parts, or without an integer in the first, are malformed.
    """
    fields = F.split("value", ",", -1)
    user = F.when(F.size(fields) > len(PROFILE_FIELDS), strict_long(F.get(fields, F.lit(0))))
    names = [F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(PROFILE_FIELDS, 1)]
    rows = lines.select("value", user.alias("user_id"), *names)
    return rows.where(F.col("user_id").isNotNull()).drop("value"), rows.where(F.col("user_id").isNull()).select("value")


def read_profiles_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless comma profile lines, as they are written: a comma always separates.

    Fields missing at the end of a short line are null; an empty field is empty text.
    """
    fields = F.split("value", ",", -1)
    names = [F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(PROFILE_FIELDS, 1)]
    return spark.read.text(path).where("value <> ''").select(strict_long(F.get(fields, F.lit(0))).alias("user_id"), *names)
