"""Hot keys: results with the hot-key split equal plain joins, and a dominant hub stays exact."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, joins
from quarry.operators.joins import heavy_keys, hot_keys, split_skewed_join
from quarry.sources.adjacency import parse_friend_lists


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    rng = random.Random(1)
    big = spark.createDataFrame(
        [(rng.choice([1, 1, 1, 2, 3, 4, None]), i) for i in range(400)], "k bigint, v bigint"
    )
    small = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e"), (None, "n")], "k bigint, s string")
    hot = hot_keys(big, "k", hot_rows=100)
    assert hot == [1]
    got = split_skewed_join(big, small, "k", how, hot=hot)
    want = big.join(small, "k", how)
    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_heavy_keys_default_threshold(spark):
    counts = spark.createDataFrame([(1, 50_000), (2, 10)] + [(i, 100) for i in range(3, 400)], "k bigint, n bigint")
    assert heavy_keys(counts, "k", "n") == [1]


def test_dominant_hub_is_exact(spark, monkeypatch):
    # Member 1 lists a third of everyone and most list it back; the rest is sparse.
    rng = random.Random(9)
    n = 600
    adj = {u: set() for u in range(n)}
    for u in range(n):
        for v in rng.sample(range(n), 3):
            if u != v:
                adj[u].add(v)
                adj[v].add(u)
    for v in rng.sample(range(2, n), n // 3):
        adj[1].add(v)
        if rng.random() < 0.95:
            adj[v].add(1)
    rows = [(u, ",".join(map(str, sorted(fs)))) for u, fs in adj.items()]
    lines = spark.createDataFrame(rows, "user_id bigint, friends string")
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        edges, _ = parse_friend_lists(lines)
        edges = edges.persist()
        sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
        assert 1 in heavy_keys(sizes, "user_id", "d")
        got = {(r["user_a"], r["user_b"]): list(r["mutual_friends"]) for r in graph.mutual_friends(edges).collect()}
        tri = {r["user_id"]: r["triangles"] for r in graph.triangle_stats(edges).collect()}
        comp = {r["user_id"]: r["component_id"] for r in graph.connected_components(graph.mutual_pairs(edges)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for a, b in itertools.combinations(range(n), 2):
        if b in adj[a] and a in adj[b]:
            want[(a, b)] = sorted((adj[a] & adj[b]) - {a, b})
    assert got == want
    nbr = {u: {v for v in adj[u] if u in adj[v]} for u in adj}
    for u, ns in nbr.items():
        if ns:
            assert tri[u] == sum(1 for x, y in itertools.combinations(sorted(ns), 2) if y in nbr[x])
    assert set(comp.values()) == {min(comp)}
