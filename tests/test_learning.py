"""The learned rating model: held-out accuracy against the per-movie mean, and exact exclusions."""

import math

from pyspark.sql import functions as F

from quarry.operators.recommend import SPLIT_AT, predict_held_out, recommend_unrated
from quarry.session import read_table


def test_prediction_beats_the_movie_mean(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    movies, ratings = read_table(spark, folder, "movies"), read_table(spark, folder, "ratings")
    pred = predict_held_out(movies, ratings).persist()
    train = ratings.join(movies.select("movie_id"), "movie_id", "left_semi").where(
        F.col("rating").isNotNull() & (F.col("rated_at") < F.lit(SPLIT_AT).cast("timestamp"))
    )
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    scored = pred.join(means, "movie_id")
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") - F.col("rating")) ** 2).alias("model"),
        F.avg((F.col("m") - F.col("rating")) ** 2).alias("base"),
        F.min("predicted").alias("lo"), F.max("predicted").alias("hi"),
    ).first()
    assert row["n"] == pred.count() > 0
    assert math.sqrt(row["model"]) <= 0.98 * math.sqrt(row["base"])
    assert 0.5 <= row["lo"] and row["hi"] <= 5.0


def test_recommendations_skip_rated_movies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    movies, ratings = read_table(spark, folder, "movies"), read_table(spark, folder, "ratings")
    recs = recommend_unrated(movies, ratings, k=10).persist()
    rated = ratings.select("user_id", "movie_id")
    assert recs.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    assert recs.join(movies, "movie_id", "left_anti").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.max("rank").alias("r"))
    assert per_user.where((F.col("c") > 10) | (F.col("c") != F.col("r"))).count() == 0
    n_movies = movies.count()
    n_rated = rated.join(movies.select("movie_id"), "movie_id", "left_semi").distinct().groupBy("user_id").count()
    short = per_user.join(n_rated, "user_id").where(
        F.col("c") < F.least(F.lit(10), F.lit(n_movies) - F.col("count"))
    )
    assert short.count() == 0


def test_sentiment_model_beats_majority_and_lexicon_on_held_out_labels(spark, data_dir):
    from quarry.plans import posts

    folder = f"{data_dir}/sf0.1"
    found = posts.sentiment_model_job(spark, folder)
    labels = read_table(spark, folder, "post_labels").withColumnRenamed("sentiment", "human")
    common = labels.where("split = 'train'").groupBy("human").count().orderBy(F.desc("count")).first()[0]
    lexicon = posts.sentiment_job(spark, folder).select("post_id", F.col("sentiment").alias("by_lexicon"))
    right = lambda c: F.avg((F.col("human") == c).cast("double"))
    model, majority, by_lexicon = found.join(labels.where("split = 'held_out'"), "post_id").join(lexicon, "post_id") \
        .agg(right(F.col("sentiment")), right(F.lit(common)), right(F.col("by_lexicon"))).first()
    assert model > majority + 0.1 and model > by_lexicon
    assert found.count() == read_table(spark, folder, "posts").select("post_id").distinct().count()


def test_recommendations_equal_brute_force_over_the_factors(spark, data_dir):
    import numpy as np

    from quarry.operators.recommend import fit_recommender, recommend_with

    folder = f"{data_dir}/sf0.001"
    movies, ratings = read_table(spark, folder, "movies"), read_table(spark, folder, "ratings")
    model, rated = fit_recommender(movies, ratings)
    got = {}
    for r in recommend_with(model, rated, 5).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
    users = {r["id"]: np.array(r["features"], dtype=np.float32) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float32) for r in model.itemFactors.collect()}
    seen = {}
    for r in rated.collect():
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
    for u, uf in users.items():
        scores = sorted(((-float(np.dot(uf, vf)), m) for m, vf in items.items() if m not in seen.get(u, set())))
        want = [m for _, m in scores[:5]]
        have = [m for _, m in sorted(got.get(u, []))]
        # Float32 scores may tie or swap at the last digit; compare score sets then.
        if have != want:
            got_scores = sorted(round(float(np.dot(uf, items[m])), 4) for m in have)
            want_scores = sorted(round(-s, 4) for s, _ in scores[:5])
            assert got_scores == want_scores, u
