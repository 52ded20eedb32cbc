"""Edge cases of readers, times and sums."""

import shutil
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.functions.formatting import utc_text
from quarry.operators import ratings, stats
from quarry.sources.profiles import parse_profiles, read_profiles_text

TOP = 2**63 - 1


@pytest.mark.parametrize("xs", [[2**60, 2**60 + 1], [2**40, 2**40 + 1, 2**40 + 1], [TOP, TOP], [TOP, -TOP - 1, 5]])
def test_variance_of_large_values(spark, xs):
    df = spark.createDataFrame([("a", x) for x in xs], "k string, x bigint")
    n, total, squares = len(xs), sum(xs), sum(x * x for x in xs)
    want = float(Fraction(squares, n) - Fraction(total, n) ** 2)
    for row in (stats.mean_variance(df).first(), stats.mean_variance(df, by="k").first()):
        assert row.variance == pytest.approx(want, rel=1e-12)
    whole = stats.mean_variance(df, integer=True).first()
    mean = abs(total) // n * (1 if total >= 0 else -1)
    assert (int(whole.mean_int), int(whole.variance_int)) == (mean, squares // n - mean * mean)


def test_utc_text_where_clocks_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1772937000000005,)], "us bigint").select(F.timestamp_micros("us").alias("t"))
        assert df.select(utc_text(F.col("t"))).first()[0] == "2026-03-08 02:30:00.000005"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_profile_field_is_not_missing(spark, scratch):
    # Made-up profiles.
    spark.createDataFrame([("1,A,B,,C,D,00001,E,F,",), ("2,A,B",)], "value string").coalesce(1).write.text(f"{scratch}/p")
    good, short = parse_profiles(read_profiles_text(spark, f"{scratch}/p"))
    row = good.first()
    assert (row.user_id, row.address, row.birth_date) == (1, "", "") and short.first().user_id == 2


def test_median_rating_is_not_rounded(spark):
    movies = spark.createDataFrame([(1, "t", "g")], "movie_id bigint, title string, genres string")
    rated = spark.createDataFrame([(1, 1, 3.12345678), (2, 1, None)], "user_id bigint, movie_id bigint, rating double")
    assert ratings.rating_stats(movies, rated).first().median_rating == 3.12345678
