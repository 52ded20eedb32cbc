"""Movie-rating operators over ``movies``, ``ratings`` and ``tags`` tables.

Joins from ratings to the catalogue are written as semi-joins where only membership
matters, so a rating is never repeated once per tag row, and aggregations run before
any join to titles, so the hot movie's rows are summed in partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.overlaps import common_rater_sums
from quarry.session import keep


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join of catalogue and ratings on ``movie_id``: unrated movies and orphan ratings drop."""
    return movies.join(ratings, "movie_id")


def tagged_ratings(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every rating paired with every tag row of its movie (the full fan-out join)."""
    t = tags.select("movie_id", F.col("user_id").alias("tag_user_id"), "tag",
                    *[c for c in tags.columns if c == "tagged_at"])
    return rated_movies(movies, ratings).join(t, "movie_id")


def catalogue_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings of movies that are in the catalogue (a semi-join; columns of ``ratings``).

    The catalogue's ids are broadcast when their count allows, so ratings are filtered
    where they are read and the hot movie's rows never meet in one task.
    """
    ids = broadcast_if_small(keep(movies.select("movie_id").distinct()))
    return ratings.join(ids, "movie_id", "left_semi")


def movie_averages(ratings: DataFrame) -> DataFrame:
    """``movie_id, avg_rating`` for every rated movie, in the catalogue or not.

    The average-rating operators take this table in place of ``ratings``, so several
    reports can share it instead of each reading all ratings.
    """
    if "avg_rating" in ratings.columns:
        return ratings
    # Aggregate first: partial sums per task, then one small row per movie to join.
    return ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movie_id, avg_rating`` for every catalogue movie with a ratings row.

    Every row counts, repeats and re-ratings included; null ratings are skipped, so a
    movie whose ratings are all null has a null average.
    """
    return movie_averages(ratings).join(movies.select("movie_id"), "movie_id", "left_semi")


def lowest_rated(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the lowest average, ties by ``movie_id``; null averages skipped."""
    avgs = average_ratings(movies, ratings).where(F.col("avg_rating").isNotNull())
    order = [F.asc("avg_rating"), F.asc("movie_id")]
    top = avgs.orderBy(*order).limit(k)
    titled = movies.select("movie_id", "title").join(F.broadcast(top), "movie_id")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return titled.select(rank.alias("rank"), "movie_id", "title", "avg_rating")


def _tagged_movies(movies: DataFrame, tags: DataFrame, tag: str) -> DataFrame:
    marked = tags.where(F.col("tag") == F.lit(tag)).select("movie_id").distinct()
    return movies.join(marked, "movie_id", "left_semi")


def ratings_for_tag(movies: DataFrame, ratings: DataFrame, tags: DataFrame, tag: str) -> DataFrame:
    """Catalogue movies with a tag row exactly equal to ``tag``, and the mean of all their ratings.

    The tag is matched exactly (case, spaces and all). The ratings of a qualifying movie
    count once each, from every rater, however many matching tag rows the movie has.
    """
    chosen = _tagged_movies(movies, tags, tag)
    return movie_averages(ratings).join(chosen, "movie_id").select(
        "movie_id", "title", F.lit(tag).alias("tag"), "avg_rating"
    )


def ratings_for_tag_and_genre(movies: DataFrame, ratings: DataFrame, tags: DataFrame, tag: str,
                              genre: str) -> DataFrame:
    """As ``ratings_for_tag``, for movies whose ``genres`` text contains ``genre`` (case-sensitive)."""
    in_genre = movies.where(F.col("genres").contains(genre))
    chosen = _tagged_movies(in_genre, tags, tag)
    return movie_averages(ratings).join(chosen, "movie_id").select(
        "movie_id", "title", F.lit(tag).alias("tag"), "genres", "avg_rating"
    )


def rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie with a non-null rating: count, mean, population variance,
    extremes and exact median.

    The median comes from the counts of equal ratings, so it is exact for any rating and
    the hot movie is as cheap as the rest.
    """
    # Summaries are computed per movie first and joined to the catalogue afterwards, so
    # no join ever gathers the hot movie's rows.
    r = ratings.where(F.col("rating").isNotNull())
    basic = r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.var_pop("rating").alias("var_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    # The median from the counts of equal ratings: exact, and no pass over a movie's rows.
    counts = r.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("movie_id").orderBy("rating")
    placed = counts.select("movie_id", "rating", F.sum("c").over(upto).alias("upto"),
                           F.sum("c").over(Window.partitionBy("movie_id")).alias("n"))
    middle = lambda place: F.min(F.when(F.col("upto") >= place, F.col("rating")))
    med = placed.groupBy("movie_id").agg(
        ((middle(F.floor((F.col("n") + 1) / 2)) + middle(F.floor(F.col("n") / 2) + 1)) / 2).alias("median_rating"))
    return basic.join(med, "movie_id").join(movies.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", "n", "mean_rating", "var_rating", "min_rating", "max_rating", "median_rating"
    )


def genre_averages(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, movies, ratings, avg_rating`` over catalogue movies listing each genre.

    Ratings are summed per movie first, so the genre fan-out multiplies one row per movie,
    not one per rating. A genre listed twice by a movie counts once.
    """
    per_movie = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    )
    genres = movies.select(
        "movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")
    ).where(F.col("genre") != "(no genres listed)")
    joined = genres.join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("c").alias("ratings"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
    )


def similar_movies(movies: DataFrame, ratings: DataFrame, min_raters: int = 20) -> DataFrame:
    """``movie_a, movie_b, raters, similarity`` for every two movies with enough raters in common.

    ``similarity`` is the Pearson correlation of the two movies' scores over the raters of
    both, to 6 decimals; null if one of the movies has the same score from all of them. A
    rater's score is the mean of all their ratings of the movie. No pair is stored for single
    raters (see ``common_rater_sums``).
    """
    scores = keep(catalogue_ratings(movies, ratings.where(F.col("rating").isNotNull() & F.col("user_id").isNotNull()))
                  # Scores around 0 lose fewer digits in sums of products.
                  .groupBy("user_id", "movie_id").agg((F.avg("rating") - 2.75).alias("x")))
    # The counts decide how the scores are dealt out, so they are needed several times before that.
    counts = keep(scores.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_raters))
    sums = common_rater_sums(scores, counts, min_raters)
    n = F.col("raters")
    spread = F.sqrt(n * F.col("saa") - F.col("sa") ** 2) * F.sqrt(n * F.col("sbb") - F.col("sb") ** 2)
    alike = F.greatest(F.least((n * F.col("sab") - F.col("sa") * F.col("sb")) / spread, F.lit(1.0)), F.lit(-1.0))
    return sums.select(
        "movie_a", "movie_b", "raters", F.when(F.col("differ_a") & F.col("differ_b"), F.round(alike, 6)).alias("similarity"))


_HALF_STEPS = [x / 2 for x in range(1, 11)]

# Copies of one repeated row that are written out at a time.
REPEAT_RUN = 10_000


def rating_checks(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load checks on the three tables.

    Returns ``(summary, bad_ratings, bad_tags)``. ``summary`` has one row per check with
    ``table_name, check_name, failing_rows``; the other two hold each failing row with a
    ``check_name`` column (a row failing two checks appears twice).
    """
    ids = movies.select("movie_id")
    known = broadcast_if_small(ids.distinct().withColumn("_known", F.lit(True)))
    movie_repeats = (
        movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
        .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("failing_rows"))
        .select(F.lit("movies").alias("table_name"), F.lit("repeated_id").alias("check_name"), "failing_rows")
    )

    def repeated(df: DataFrame) -> DataFrame:
        # Copies beyond the first of identical rows, found by counting (partially
        # aggregated, so a row repeated millions of times is still cheap).
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
        # Copies are written out in short runs, so no array grows with their number.
        runs = counts.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_c") - 1, F.lit(REPEAT_RUN))))
        run = F.least(F.col("_c") - F.col("_from"), F.lit(REPEAT_RUN)).cast("int")
        return runs.select(*df.columns, F.explode(F.array_repeat(F.lit(1), run)).alias("_x")).drop("_x")

    r = ratings.join(known, "movie_id", "left")
    bad_r = r.select(
        *ratings.columns,
        F.when(F.col("rating").isNull(), "null_rating")
        .alias("c1"),
        F.when(F.col("rating").isNotNull() & ~F.col("rating").isin(_HALF_STEPS), "bad_rating").alias("c2"),
        F.when(F.col("_known").isNull(), "unknown_movie").alias("c3"),
    )
    bad_ratings = bad_r.select(*ratings.columns, F.explode(F.array_compact(F.array("c1", "c2", "c3"))).alias("check_name"))
    bad_ratings = bad_ratings.unionByName(
        repeated(ratings.select(*ratings.columns)).withColumn("check_name", F.lit("repeated_row"))
    )
    t = tags.join(known, "movie_id", "left")
    bad_t = t.select(
        *tags.columns,
        F.when(F.col("_known").isNull(), "unknown_movie").alias("c1"),
        F.when(F.col("tag").rlike(r"^[\s\p{Z}\x1C-\x1F\x85]*$"), "blank_tag").alias("c2"),
    )
    bad_tags = bad_t.select(*tags.columns, F.explode(F.array_compact(F.array("c1", "c2"))).alias("check_name"))
    bad_tags = bad_tags.unionByName(
        repeated(tags.select(*tags.columns)).withColumn("check_name", F.lit("repeated_row"))
    )
    return movie_repeats, bad_ratings, bad_tags


def check_summary(movie_repeats: DataFrame, bad_ratings: DataFrame, bad_tags: DataFrame) -> DataFrame:
    """One row per check with its failing-row count, zeros included."""
    spark = movie_repeats.sparkSession
    checks = spark.createDataFrame(
        [("ratings", "null_rating"), ("ratings", "bad_rating"), ("ratings", "unknown_movie"),
         ("ratings", "repeated_row"), ("tags", "unknown_movie"), ("tags", "repeated_row"),
         ("tags", "blank_tag")],
        "table_name string, check_name string",
    )
    counted = (
        bad_ratings.groupBy("check_name").count().withColumn("table_name", F.lit("ratings"))
        .unionByName(bad_tags.groupBy("check_name").count().withColumn("table_name", F.lit("tags")))
    )
    rest = checks.join(counted, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("failing_rows")
    )
    return movie_repeats.select("table_name", "check_name", F.col("failing_rows").cast("bigint")).unionByName(rest)
