"""Integer-file jobs over the stored ``number_lines`` table under ``folder``.

Each job parses the lines once into a stored table of values (malformed lines go to a
quarantine table) and summarises that table, so the scan and parse are not repeated
by the passes of a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.session import materialize, new_output_dir, read_table, releases_caches
from quarry.sinks.files import write_text
from quarry.sources.numbers import parse_number_lines


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_output_dir(spark, name)


def parse_and_store(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Parse ``line_id, source, value_text`` rows into a stored ``line_id, source, x`` table.

    Malformed lines go to a quarantine table beside it; none fails the job.
    """
    out = _out(spark, out, "numbers")
    values, malformed = parse_number_lines(lines)
    malformed.write.mode("overwrite").parquet(f"{out}/malformed")
    return materialize(values, f"{out}/values")


def parsed_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the stored ``number_lines`` table (see ``parse_and_store``)."""
    return parse_and_store(spark, read_table(spark, folder, "number_lines"), out)


@releases_caches
def mean_variance_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean and population variance of all values, also written as ``mean=M, variance=V``."""
    out = _out(spark, out, "mean_variance")
    result = materialize(stats.mean_variance(parsed_values(spark, folder, out)), f"{out}/table")
    line = F.format_string("mean=%s, variance=%s", F.col("mean").cast("string"),
                           F.col("variance").cast("string"))
    write_text(result.coalesce(1), f"{out}/report", line)
    return result


@releases_caches
def mean_variance_from_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Mean and population variance of ``line_id, source, value_text`` rows from any source,
    such as ``sources.numbers.read_number_text``; also written as ``mean=M, variance=V``."""
    out = _out(spark, out, "mean_variance")
    result = materialize(stats.mean_variance(parse_and_store(spark, lines, out)), f"{out}/table")
    line = F.format_string("mean=%s, variance=%s", F.col("mean").cast("string"),
                           F.col("variance").cast("string"))
    write_text(result.coalesce(1), f"{out}/report", line)
    return result


@releases_caches
def min_max_median_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """True minimum, maximum and exact median, also written as ``min=A, max=B, median=C``."""
    out = _out(spark, out, "min_max_median")
    values = parsed_values(spark, folder, out)
    g = values.withColumn("_g", F.lit(0))
    mm = stats.min_max(g, "x", "_g")
    med = stats.exact_median(values, "x")
    result = mm.join(med.withColumn("_g", F.lit(0)), "_g", "right").select(
        "min_value", "max_value", "median"
    )
    result = materialize(result, f"{out}/table")
    line = F.format_string(
        "min=%s, max=%s, median=%s", F.col("min_value").cast("string"),
        F.col("max_value").cast("string"), F.col("median").cast("string"),
    )
    write_text(result.coalesce(1), f"{out}/report", line)
    return result


@releases_caches
def moments_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-source ``n, total, total_sq``, stored as a mergeable summary table."""
    out = _out(spark, out, "moments")
    return materialize(stats.moments(parsed_values(spark, folder, out), "x", "source"), f"{out}/summary")


@releases_caches
def store_moments(spark: SparkSession, lines: DataFrame, store: str,
                  out: str | None = None) -> DataFrame:
    """Summarise one load of number lines per source and store it at ``store``."""
    values = parse_and_store(spark, lines, _out(spark, out, "moments_load"))
    return materialize(stats.moments(values, "x", "source"), store)


@releases_caches
def merge_moments_load(spark: SparkSession, lines: DataFrame, stored: str, store: str,
                       out: str | None = None) -> DataFrame:
    """Upsert the per-source summary of a new load into the summary stored at ``stored``.

    Sources in both add their counts and sums; sources in one keep theirs. The merged
    table is written as the store's next version at ``store`` and equals the summary of
    all loads together.
    """
    values = parse_and_store(spark, lines, _out(spark, out, "moments_load"))
    update = stats.moments(values, "x", "source")
    previous = spark.read.parquet(stored)
    return materialize(stats.merge_moments(previous, update, "source"), store)


@releases_caches
def mean_variance_by_source_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "mean_variance_by_source")
    return materialize(stats.mean_variance(parsed_values(spark, folder, out), "x", "source"), f"{out}/table")


@releases_caches
def mean_variance_integer_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "mean_variance_integer")
    return materialize(stats.mean_variance_integer(parsed_values(spark, folder, out), "x"), f"{out}/table")


@releases_caches
def min_max_median_by_source_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "min_max_median_by_source")
    values = parsed_values(spark, folder, out)
    mm = stats.min_max(values, "x", "source")
    med = stats.exact_median(values, "x", "source")
    result = med.join(mm, "source").select("source", "n", "min_value", "max_value", "median")
    return materialize(result, f"{out}/table")


@releases_caches
def quantiles_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "quantiles")
    result = stats.approx_quantiles(parsed_values(spark, folder, out), "x", "source",
                                    (0.25, 0.5, 0.75), rel_error=0.001)
    return materialize(result, f"{out}/table")
