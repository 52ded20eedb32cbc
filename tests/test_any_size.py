"""Lexicons larger than a map and ids beyond 32 bits. All rows are made up for the tests."""

import datetime as dt
from quarry.operators.recommend import predict_held_out, recommend_unrated


def test_rating_models_take_long_ids(spark):
    far = 1 << 40
    movies = spark.createDataFrame([(far + m, f"m{m}", "Drama") for m in range(6)], "movie_id bigint, title string, genres string")
    rows = [(far * 2 + u, far + m, 1.0 + (u + m) % 4, dt.datetime(2024 + (u + m) % 2, 6, 1)) for u in range(8) for m in range(6) if (u * m) % 5 != 4]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    rated = {(u, m) for u, m, *_ in rows}
    recs = recommend_unrated(movies, ratings, k=2, iters=2).collect()
    assert {(r.user_id, r.movie_id) for r in recs} == {(far * 2 + u, far + m) for u in range(8) for m in range(6)} - rated
    held_out = {(u, m) for u, m, _, at in rows if at.year == 2025}
    assert {(r.user_id, r.movie_id) for r in predict_held_out(movies, ratings, iters=2).collect()} == held_out
