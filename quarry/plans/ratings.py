"""Movie-rating jobs over the stored ``movies``, ``ratings`` and ``tags`` tables.

The CSV reports fail when their output folder exists, like the original jobs; without
an explicit folder each run writes to a fresh one under the shared scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ratings as R
from quarry.operators.recommend import predict_held_out, recommend_unrated
from quarry.session import materialize, new_output_dir, path_exists, read_table, releases_caches
from quarry.sinks.files import write_csv
from quarry.sources.movielens import read_csv_table

DEFAULT_TAG = "action"
DEFAULT_GENRE = "Thriller"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_output_dir(spark, name)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _report(df: DataFrame, out: str, order_by: list[str] | None = None) -> DataFrame:
    if path_exists(df.sparkSession, f"{out}/csv"):
        raise FileExistsError(f"{out}/csv exists; a report never replaces an earlier one")
    result = materialize(df, f"{out}/table")
    write_csv(result, f"{out}/csv", single_file=order_by is not None, order_by=order_by)
    return result


@releases_caches
def movie_average_ratings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return _report(R.average_ratings(movies, ratings), _out(spark, out, "movie_averages"))


@releases_caches
def lowest_rated_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return _report(R.lowest_rated(movies, ratings, k), _out(spark, out, "lowest_rated"), ["rank"])


@releases_caches
def tag_average_job(spark: SparkSession, folder: str, out: str | None = None,
                    tag: str = DEFAULT_TAG) -> DataFrame:
    movies, ratings, tags = _tables(spark, folder, "movies", "ratings", "tags")
    return _report(R.ratings_for_tag(movies, ratings, tags, tag), _out(spark, out, "tag_averages"))


@releases_caches
def tag_genre_average_job(spark: SparkSession, folder: str, out: str | None = None,
                          tag: str = DEFAULT_TAG, genre: str = DEFAULT_GENRE) -> DataFrame:
    movies, ratings, tags = _tables(spark, folder, "movies", "ratings", "tags")
    return _report(R.ratings_for_tag_and_genre(movies, ratings, tags, tag, genre),
                   _out(spark, out, "tag_genre_averages"))


@releases_caches
def rating_checks_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count failing rows per load check; failing ratings and tags go to quarantine tables."""
    out = _out(spark, out, "rating_checks")
    movies, ratings, tags = _tables(spark, folder, "movies", "ratings", "tags")
    movie_repeats, bad_ratings, bad_tags = R.rating_checks(movies, ratings, tags)
    bad_ratings = materialize(bad_ratings, f"{out}/quarantine_ratings")
    bad_tags = materialize(bad_tags, f"{out}/quarantine_tags")
    return materialize(R.check_summary(movie_repeats, bad_ratings, bad_tags), f"{out}/summary")


@releases_caches
def rating_stats_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return materialize(R.rating_stats(movies, ratings), f"{_out(spark, out, 'rating_stats')}/table")


@releases_caches
def genre_averages_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return materialize(R.genre_averages(movies, ratings), f"{_out(spark, out, 'genre_averages')}/table")


@releases_caches
def rating_prediction_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return materialize(predict_held_out(movies, ratings), f"{_out(spark, out, 'prediction')}/table")


@releases_caches
def recommendations_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return materialize(recommend_unrated(movies, ratings, k), f"{_out(spark, out, 'recommend')}/table")


@releases_caches
def similar_movies_job(spark: SparkSession, folder: str, out: str | None = None, min_raters: int = 20) -> DataFrame:
    """How alike raters rate every two movies with enough raters in common."""
    movies, ratings = _tables(spark, folder, "movies", "ratings")
    return materialize(R.similar_movies(movies, ratings, min_raters), f"{_out(spark, out, 'similar_movies')}/table")


@releases_caches
def csv_reports(spark: SparkSession, movies: str, ratings: str, tags: str, out: str | None = None, k: int = 10,
                tag: str = DEFAULT_TAG, genre: str = DEFAULT_GENRE) -> DataFrame:
    """The four rating reports from header CSV files: ``report, movie_id, title, avg_rating``.

    ``average`` has all rated movies, ``lowest`` the k with the lowest average, ``tag`` those
    with the tag, and ``tag_genre`` those that are also in the genre. Each report is written
    as CSV under its own name in ``out``; if one of them is there already, nothing is written.
    """
    out = _out(spark, out, "csv_reports")
    names = ("average", "lowest", "tag", "tag_genre")
    for name in names:
        if path_exists(spark, f"{out}/{name}/csv"):
            raise FileExistsError(f"{out}/{name}/csv exists; a report never replaces an earlier one")
    parsed = lambda path, kind: read_csv_table(spark, path, kind, line_breaks=True)
    # Each file is parsed once. The reports share the averages, so no rating is stored or read again.
    store = new_output_dir(spark, "csv_tables")
    m = materialize(parsed(movies, "movies"), f"{store}/movies")
    averages = materialize(R.movie_averages(parsed(ratings, "ratings")), f"{store}/averages")
    t = materialize(parsed(tags, "tags").where(F.col("tag") == F.lit(tag)), f"{store}/tags")
    found = (R.average_ratings(m, averages).join(m.select("movie_id", "title"), "movie_id"), R.lowest_rated(m, averages, k),
             R.ratings_for_tag(m, averages, t, tag), R.ratings_for_tag_and_genre(m, averages, t, tag, genre))
    union = None
    for name, report in zip(names, found):
        stored = _report(report, f"{out}/{name}", ["rank"] if name == "lowest" else None)
        rows = stored.select(F.lit(name).alias("report"), "movie_id", "title", "avg_rating")
        union = rows if union is None else union.unionByName(rows)
    return union
