"""Friend suggestions on graphs with hubs, against all paths of two steps. The graphs are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.operators.joins import pairs_within
from quarry.operators.suggestions import suggest_friends
from quarry.session import materialize


def plain(edges, k):
    listed, friends = defaultdict(set), defaultdict(set)
    for a, b in edges:
        listed[a].add(b)
    for a, b in edges:
        if a in listed[b]:
            friends[a].add(b)
    rows = []
    for u in friends:
        shared = Counter(c for m in friends[u] for c in friends[m] if c != u and c not in listed[u])
        rows += [(u, i, c, n) for i, (c, n) in enumerate(sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("max_hubs,hub_degree", [(12, 20), (2, 20), (12, 10_000)])
def test_suggestions_equal_all_two_step_paths(spark, max_hubs, hub_degree):
    rng = random.Random(5)
    edges = set()
    for hub, share in ((0, 0.9), (1, 0.5), (2, 0.3), (299, 0.2)):
        edges |= {e for m in range(300) if m != hub and rng.random() < share for e in ((hub, m), (m, hub))}
    for _ in range(250):
        a, b = rng.sample(range(300), 2)
        edges |= {(a, b), (b, a)} if rng.random() < 0.8 else {(a, b)}
    # Member 7 lists nearly everyone, so the first lists have nobody left to suggest.
    edges |= {(7, m) for m in range(280) if m != 7}
    df = spark.createDataFrame(sorted(edges), "user_id bigint, friend_id bigint")
    assert sorted(tuple(r) for r in suggest_friends(df, 3, max_hubs, hub_degree).collect()) == plain(edges, 3)


def test_no_friends_no_suggestions(spark):
    df = spark.createDataFrame([(1, 2), (3, 2)], "user_id bigint, friend_id bigint")
    assert suggest_friends(df).collect() == []


def test_pairs_of_a_large_group_come_once(spark):
    rows = [("a", i, i * 10) for i in range(40)] + [("b", 1, 5), ("b", 0, 6), ("c", 1, 1), (None, 1, 1), (None, 2, 2)]
    got = pairs_within(spark.createDataFrame(rows, "k string, i bigint, v bigint"), "k", "i", block=7)
    want = [("a", i, i * 10, j, j * 10) for i in range(40) for j in range(i + 1, 40)] + [("b", 0, 6, 1, 5)]
    assert sorted(tuple(r) for r in got.select("k", "i_a", "v_a", "i_b", "v_b").collect()) == want


def test_pairs_with_a_shared_friend_are_never_stored(spark, monkeypatch):
    stored = []

    def counted(df, path):
        table = materialize(df, path)
        stored.append(table.count())
        return table

    monkeypatch.setattr("quarry.operators.suggestions.materialize", counted)
    edges = [e for centre in (0, 1) for m in range(2, 62) for e in ((centre, m), (m, centre))]
    df = spark.createDataFrame(edges, "user_id bigint, friend_id bigint")
    got = suggest_friends(df, 3, max_hubs=1, hub_degree=50).collect()
    assert sorted(tuple(r) for r in got) == plain(set(edges), 3)
    assert max(stored) < 60 * 59


def test_tasks_grow_with_the_pairs_they_count(spark, monkeypatch):
    monkeypatch.setattr("quarry.operators.suggestions.TASK_PAIRS", 100)
    edges = [e for centre in (0, 1) for m in range(2, 32) for e in ((centre, m), (m, centre))]
    got = suggest_friends(spark.createDataFrame(edges, "user_id bigint, friend_id bigint"), 3)
    # 30 friends of either centre meet both ways, and so do the two friends of each of the 30.
    tasks = -(-(2 * 30 * 29 + 30 * 2) // 100)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(rf"RepartitionByExpression \[.*\], {tasks}\b", plan)) == 3
    assert sorted(tuple(r) for r in got.collect()) == plain(set(edges), 3)


@pytest.mark.parametrize("hub_degree", [20, 10_000])
def test_members_with_many_friends_may_be_dealt_out(spark, monkeypatch, hub_degree):
    monkeypatch.setattr("quarry.operators.suggestions.heavy_keys", lambda *_: [0, 1, 2])
    rng = random.Random(6)
    edges = {e for a in range(60) for b in range(a) if rng.random() < (0.6 if b < 3 else 0.05) for e in ((a, b), (b, a))}
    df = spark.createDataFrame(sorted(edges), "user_id bigint, friend_id bigint")
    assert sorted(tuple(r) for r in suggest_friends(df, 3, 2, hub_degree).collect()) == plain(edges, 3)
