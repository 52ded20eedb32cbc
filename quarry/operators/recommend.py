"""Rating prediction and top-k recommendation with Spark ML.

The model is a global mean plus regularised rater and movie offsets, fitted with a
few alternating aggregation passes, plus a low-rank ALS model (Spark ML) of what the
offsets leave over. Every step is a distributed aggregation, join or ALS fit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.best_scores import best_unseen
from quarry.operators.joins import hot_keys, split_skewed_join
from quarry.operators.ratings import catalogue_ratings
from quarry.session import keep

# Parts that long ids are numbered in.
ID_BUCKETS = 1024

SPLIT_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _clip(c: F.Column) -> F.Column:
    return F.least(F.greatest(c, F.lit(0.5)), F.lit(5.0))


def _attach(df: DataFrame, table: DataFrame, key: str, hot: list | None) -> DataFrame:
    """Left-join a per-key table, with hot keys (the busiest movies and raters) broadcast."""
    return split_skewed_join(df, table, key, "left", hot=hot or [])


def fit_offsets(train: DataFrame, reg_movie: float = 5.0, reg_user: float = 5.0,
                passes: int = 2) -> tuple[float, DataFrame, DataFrame, dict]:
    """Global mean and shrunk movie and rater offsets.

    Returns ``(mu, movie_bias, user_bias, hot)`` where ``hot`` maps ``movie_id`` and
    ``user_id`` to their hot keys, found once and reused by every join of the fit.
    """
    hot = {"movie_id": hot_keys(train, "movie_id"), "user_id": hot_keys(train, "user_id")}
    mu = train.agg(F.avg("rating")).first()[0]
    user_bias = train.select("user_id").distinct().withColumn("bu", F.lit(0.0))
    movie_bias = None
    for _ in range(passes):
        r = _attach(train, user_bias, "user_id", hot["user_id"])
        movie_bias = r.groupBy("movie_id").agg(
            (F.sum(F.col("rating") - mu - F.coalesce("bu", F.lit(0.0))) / (F.count(F.lit(1)) + reg_movie)).alias("bi")
        )
        movie_bias = keep(movie_bias)
        r = _attach(train, movie_bias, "movie_id", hot["movie_id"])
        user_bias = r.groupBy("user_id").agg(
            (F.sum(F.col("rating") - mu - F.coalesce("bi", F.lit(0.0))) / (F.count(F.lit(1)) + reg_user)).alias("bu")
        )
        user_bias = keep(user_bias)
    return mu, movie_bias, user_bias, hot


def _with_offsets(df: DataFrame, mu: float, movie_bias: DataFrame, user_bias: DataFrame,
                  hot: dict) -> DataFrame:
    with_movie = _attach(df, movie_bias, "movie_id", hot["movie_id"])
    return _attach(with_movie, user_bias, "user_id", hot["user_id"]).withColumn(
        "base", F.lit(mu) + F.coalesce("bi", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0))
    )


def _als(rank: int, reg: float, iters: int, seed: int) -> ALS:
    return ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, userCol="user_id",
               itemCol="movie_id", ratingCol="residual", coldStartStrategy="nan",
               nonnegative=False)


def id_numbers(table: DataFrame, key: str) -> DataFrame | None:
    """``key, number`` with a small number for each id, or None if all ids fit 32 bits as they are.

    ALS takes 32-bit ids only. Ids are numbered within many buckets by hash, so no task sorts
    them all.
    """
    low, high = table.agg(F.min(key), F.max(key)).first()
    if low is None or (low >= -(2**31) and high < 2**31):
        return None
    ids = table.select(key).where(F.col(key).isNotNull()).distinct().withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS)))
    row = F.row_number().over(Window.partitionBy("bucket").orderBy(key))
    return keep(ids.select(key, ((row - 1) * ID_BUCKETS + F.col("bucket")).alias("number")))


def _with_numbered_ids(movies: DataFrame, ratings: DataFrame, run: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``run(movies, ratings)`` with ids that ALS takes, and the true ids in its result."""
    numbers = {"user_id": id_numbers(ratings, "user_id"), "movie_id": id_numbers(movies, "movie_id")}
    numbers = {key: table for key, table in numbers.items() if table is not None}

    def numbered(df: DataFrame) -> DataFrame:
        for key in numbers.keys() & set(df.columns):
            df = split_skewed_join(df, numbers[key], key).drop(key).withColumnRenamed("number", key)
        return df

    found = run(numbered(movies), numbered(ratings))
    columns = found.columns
    for key, table in numbers.items():
        found = split_skewed_join(found, table.select(F.col("number").alias(key), F.col(key).alias("id")), key).drop(key).withColumnRenamed("id", key)
    return found.select(*columns)


def predict_held_out(movies: DataFrame, ratings: DataFrame, split_at: dt.datetime = SPLIT_AT,
                     rank: int = 8, reg: float = 0.3, iters: int = 5, seed: int = 7) -> DataFrame:
    """Predict ratings on or after ``split_at`` from ratings before it.

    Test rows are rated at or after the split, with a rater and a movie that each have a
    training row. Output ``user_id, movie_id, rating, predicted`` with predictions in
    [0.5, 5.0]; no test rating is seen while fitting.
    """
    return _with_numbered_ids(movies, ratings, lambda m, r: _predict(m, r, split_at, rank, reg, iters, seed))


def _predict(movies: DataFrame, ratings: DataFrame, split_at: dt.datetime, rank: int, reg: float, iters: int,
             seed: int) -> DataFrame:
    usable = catalogue_ratings(movies, ratings).where(F.col("rating").isNotNull())
    ts = F.lit(split_at).cast("timestamp")
    train = keep(usable.where(F.col("rated_at") < ts).select("user_id", "movie_id", "rating"))
    test = (
        usable.where(F.col("rated_at") >= ts)
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("movie_id").distinct(), "movie_id", "left_semi")
        .select("user_id", "movie_id", "rating")
    )
    mu, movie_bias, user_bias, hot = fit_offsets(train)
    resid = _with_offsets(train, mu, movie_bias, user_bias, hot).withColumn(
        "residual", F.col("rating") - F.col("base")
    )
    model = _als(rank, reg, iters, seed).fit(resid.select("user_id", "movie_id", "residual"))
    scored = model.transform(_with_offsets(test, mu, movie_bias, user_bias, hot))
    extra = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    return scored.select("user_id", "movie_id", "rating", _clip(F.col("base") + extra).alias("predicted"))


def fit_recommender(movies: DataFrame, ratings: DataFrame, rank: int = 8, reg: float = 0.1,
                    iters: int = 5, seed: int = 7):
    """ALS fitted on every non-null catalogue rating; returns ``(model, rated)``.

    ``rated`` holds the distinct ``user_id, movie_id`` pairs each rater has rated.
    """
    usable = catalogue_ratings(movies, ratings).where(F.col("rating").isNotNull())
    train = keep(usable.select("user_id", "movie_id", "rating"))
    als = ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, userCol="user_id",
              itemCol="movie_id", ratingCol="rating", coldStartStrategy="drop")
    return als.fit(train), keep(train.select("user_id", "movie_id").distinct())


def recommend_with(model, rated: DataFrame, k: int = 10) -> DataFrame:
    """For each rater, the ``k`` movies they have not rated that ``model`` scores highest.

    Every rater's best are searched among all movies but the rated ones, so the exclusion is
    exact, with no cap on how many movies a rater has rated. Ties break by ``movie_id``.
    Output ``user_id, rank, movie_id, score``.
    """
    return best_unseen(model.userFactors, model.itemFactors, rated, k)


def recommend_unrated(movies: DataFrame, ratings: DataFrame, k: int = 10, rank: int = 8,
                      reg: float = 0.1, iters: int = 5, seed: int = 7) -> DataFrame:
    """For each rater, the ``k`` catalogue movies they have not rated that ALS scores highest
    (see ``recommend_with``). With ids beyond 32 bits, equal scores come in no set order."""
    return _with_numbered_ids(movies, ratings, lambda m, r: recommend_with(*fit_recommender(m, r, rank, reg, iters, seed), k))
