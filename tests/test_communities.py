"""Friend communities on graphs whose groups are known. The graphs are made up."""

import random
from collections import Counter

from quarry.operators.communities import friend_communities


def divided(spark, pairs):
    rows = friend_communities(spark.createDataFrame(sorted(pairs), "user_a bigint, user_b bigint")).collect()
    found = {r.user_id: r.community_id for r in rows}
    sizes = Counter(found.values())
    assert len(found) == len(rows) and set(found) == {m for p in pairs for m in p}
    assert all(r.community_size == sizes[r.community_id] for r in rows)
    assert all(c == min(m for m in found if found[m] == c) for c in sizes)
    return found


def modularity(pairs, found):
    volume = Counter(found[m] for p in pairs for m in p)
    inner = sum(found[a] == found[b] for a, b in pairs)
    return inner / len(pairs) - sum((v / 2 / len(pairs)) ** 2 for v in volume.values())


def test_a_hub_leaves_the_groups_around_it_apart(spark):
    rng = random.Random(3)
    groups = [range(1 + 20 * g, 21 + 20 * g) for g in range(6)]
    pairs = {(a, b) for g in groups for a in g for b in g if a < b and rng.random() < 0.6}
    pairs |= {(0, m) for g in groups for m in g if rng.random() < 0.7}
    # Two members whom no path connects to the others.
    pairs.add((900, 901))
    found = divided(spark, pairs)
    planted = {m: i for i, g in enumerate(groups) for m in g} | {0: 0, 900: 9, 901: 9}
    assert modularity(pairs, found) >= 0.95 * modularity(pairs, planted) > 0.5
    assert {m for m in found if found[m] == found[900]} == {900, 901}


def test_small_graphs_are_no_worse_than_chance(spark):
    assert divided(spark, {(1, 2)}) == {1: 1, 2: 1}
    assert friend_communities(spark.createDataFrame([], "user_a bigint, user_b bigint")).collect() == []
