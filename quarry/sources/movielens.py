"""Movie catalogue, ratings and tags, from Parquet or from header CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names in the public header CSV layout, and the names and types used here.
CSV_COLUMNS = {
    "movies": [("movieId", "movie_id", "bigint"), ("title", "title", "string"),
               ("genres", "genres", "string")],
    "ratings": [("userId", "user_id", "bigint"), ("movieId", "movie_id", "bigint"),
                ("rating", "rating", "double"), ("timestamp", "rated_at", "timestamp")],
    "tags": [("userId", "user_id", "bigint"), ("movieId", "movie_id", "bigint"),
             ("tag", "tag", "string"), ("timestamp", "tagged_at", "timestamp")],
}


# Stands for a missing value while a file is read, so that quoted empty text stays empty text.
_MISSING = "\x00missing"


def read_csv_table(spark: SparkSession, path: str, kind: str, line_breaks: bool = False) -> DataFrame:
    """Read a header CSV of ``kind`` (movies, ratings or tags) into typed snake_case columns.

    Every column is read as text and cast with ``try_cast``, so one bad value becomes null
    rather than failing the load. A doubled quote inside a quoted field is an escaped
    quote (``escape='"'``), quoted empty text stays empty, and a field with nothing in it is
    null. A numeric timestamp is taken as epoch seconds.

    With ``line_breaks``, quoted fields may hold line breaks. One task then reads a whole
    file, so land large tables as many files.
    """
    raw = spark.read.options(header=True, escape='"', nullValue=_MISSING, multiLine=line_breaks).csv(path)
    cols = []
    for src, dst, typ in CSV_COLUMNS[kind]:
        if src not in raw.columns:
            continue
        c = F.col(f"`{src}`")
        if typ == "timestamp":
            secs = c.try_cast("bigint")
            c = F.when(secs.isNotNull(), F.timestamp_seconds(secs)).otherwise(c.try_cast("timestamp"))
        elif typ != "string":
            c = c.try_cast(typ)
        cols.append(c.alias(dst))
    return raw.select(*cols)
