"""Integer files: one number per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import strict_long


def parse_number_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``line_id, source, value_text`` rows into parsed values and malformed lines.

    Returns ``(values, malformed)``: ``values`` has ``line_id, source, x`` for every line
    that is an optionally signed run of ASCII digits fitting 64 bits (surrounding ASCII
    white space allowed); ``malformed`` keeps ``line_id, source, value_text`` of the rest.
    Nothing fails the job.
    """
    x = strict_long(F.col("value_text"))
    tagged = lines.select("line_id", "source", "value_text", x.alias("x"))
    values = tagged.where(F.col("x").isNotNull()).select("line_id", "source", "x")
    malformed = tagged.where(F.col("x").isNull()).select("line_id", "source", "value_text")
    return values, malformed


def read_number_text(spark: SparkSession, path: str) -> DataFrame:
    """Read integer text files as ``line_id, source, value_text``.

    ``source`` is the file path and ``line_id`` a unique id within this read (ordered by
    file and position), so the result feeds ``parse_number_lines`` like the stored table.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("value_text"), F.input_file_name().alias("source")
    )
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "source", "value_text")
