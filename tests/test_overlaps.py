import math
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import overlaps
from quarry.operators import ratings as R


def _random_ratings(spark):
    draw = random.Random(5)
    scores = {(u, m): draw.randint(1, 10) / 2 for u in range(60) for m in range(1, 31) if draw.random() < 0.5}
    movies = spark.createDataFrame([(m, "t", "g") for m in range(1, 31)], "movie_id bigint, title string, genres string")
    return scores, movies, spark.createDataFrame([(u, m, x) for (u, m), x in scores.items()], "user_id bigint, movie_id bigint, rating double")


@pytest.mark.parametrize("list_raters", [7, 250_000])
def test_similar_movies_equal_plain_correlations_however_lists_are_cut(spark, monkeypatch, list_raters):
    monkeypatch.setattr(overlaps, "LIST_RATERS", list_raters)
    scores, movies, ratings = _random_ratings(spark)
    want = {}
    for a, b in combinations(range(1, 31), 2):
        both = [(scores[u, a], scores[u, b]) for u in range(60) if (u, a) in scores and (u, b) in scores]
        if len(both) >= 15:
            mx, my = (sum(side) / len(both) for side in zip(*both))
            spread = math.sqrt(sum((x - mx) ** 2 for x, _ in both) * sum((y - my) ** 2 for _, y in both))
            want[a, b] = len(both), pytest.approx(sum((x - mx) * (y - my) for x, y in both) / spread, abs=2e-6)
    got = {(r.movie_a, r.movie_b): (r.raters, r.similarity) for r in R.similar_movies(movies, ratings, 15).collect()}
    assert len(want) > 50 and got == want


def test_pairs_of_single_raters_are_never_rows(spark):
    _, movies, ratings = _random_ratings(spark)
    plan = R.similar_movies(movies, ratings, 15)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join Inner" in line and "user_id" in line]


def test_every_two_blocks_meet_in_one_partition(spark):
    rows = spark.range(40).withColumnRenamed("id", "k")
    dealt = overlaps.meet_once(rows, "k", 7).select("k", "step", F.spark_partition_id().alias("p")).collect()
    block = {r.k: r.p for r in dealt if r.step == 0}
    meetings = [(min(a.k, b.k), max(a.k, b.k)) for a in dealt if a.step == 0 for b in dealt
                if a.p == b.p and (b.step > 0 or a.k < b.k)]
    assert len(block) == 40 and sorted(meetings) == sorted(combinations(range(40), 2))


def test_raters_are_counted_once_and_nulls_and_repeats_change_nothing(spark):
    scores, movies, ratings = _random_ratings(spark)
    plain = R.similar_movies(movies, ratings, 15)
    plan = plain._jdf.queryExecution().withCachedData().toString()
    assert re.search(r"InMemoryRelation \[movie_id#\d+L?, n#\d+L?\]", plan)
    odd = spark.createDataFrame([(None, 1, 1.0), (1, None, 1.0), (2, 1, None), (3, 99, 1.0)], ratings.schema)
    repeated = R.similar_movies(movies.union(movies), ratings.union(ratings).union(odd), 15)
    assert sorted(map(tuple, repeated.collect())) == sorted(map(tuple, plain.collect())) != []
