"""Communities: groups of members who are mostly friends with each other.

The search raises modularity, the share of friendships inside communities beyond what the
members' degrees would give by chance. Members start alone and move, round by round, to the
community of friends where they add most. Then each community becomes one node of a smaller
graph and the search goes on there (Blondel et al., 2008). All members decide at once, so only
half of them, drawn anew in each round, may move: friends don't just swap places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, degrees
from quarry.operators.joins import MIN_HOT_ROWS, heavy_keys, hot_keys, split_skewed_join
from quarry.session import keep, materialize, new_output_dir

# Rounds of moves before communities become nodes. More rounds find slightly better groups.
ROUNDS = 4

# The search ends when a smaller graph raises modularity by less than this.
LEAST_GAIN = 0.02


def _with_volumes(nodes: DataFrame, count: int) -> DataFrame:
    """``node, k, c`` with ``volume``, the sum of ``k`` over the community ``c``, for ``count`` nodes."""
    totals = nodes.groupBy("c").agg(F.sum("k").alias("volume"), F.count(F.lit(1)).alias("n"))
    share = count // (4 * int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot = heavy_keys(totals, "c", "n", max(MIN_HOT_ROWS, share)) if count >= MIN_HOT_ROWS else []
    return split_skewed_join(nodes.select("node", "k", "c"), totals.select("c", "volume"), "c", hot=hot)


def _moved(links: DataFrame, nodes: DataFrame, hubs: list, ends: int, turn: int) -> DataFrame:
    """``node, k, c, wants``: communities after one round, and who would gain by moving.

    A node of degree k with w links into a community of volume V (without the node itself)
    gains w - k * V / ``ends`` there. Every node's own community is among its choices, so no
    join on the node is needed.
    """
    there = nodes.select(F.col("node").alias("v"), "c", "volume")
    near = split_skewed_join(links.where("u != v"), there, "v", hot=hubs).select(F.col("u").alias("node"), "k", "c", "volume", "w", F.lit(0).alias("own"))
    own = nodes.select("node", "k", "c", "volume", F.lit(0).cast("bigint").alias("w"), F.lit(1).alias("own"))
    choices = near.unionByName(own).groupBy("node", "c").agg(
        F.max("k").alias("k"), F.max("volume").alias("volume"), F.sum("w").alias("w"), F.max("own").alias("own"))
    gain = F.col("w") - F.col("k").cast("double") * (F.col("volume") - F.col("own") * F.col("k")) / ends
    # The larger gain wins, then staying, then the smaller community id.
    best = choices.groupBy("node").agg(
        F.max("k").alias("k"), F.max(F.struct(gain.alias("gain"), "own", (-F.col("c")).alias("c"))).alias("best"),
        F.max(F.when(F.col("own") == 1, F.col("c"))).alias("c"))
    wants = F.col("best.own") == 0
    may = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", "k", F.when(wants & may, -F.col("best.c")).otherwise(F.col("c")).alias("c"), wants.alias("wants"))


def _contracted(links: DataFrame, nodes: DataFrame, hubs: list) -> DataFrame:
    """Links between communities, each now one node; links inside one become a link to itself."""
    to = split_skewed_join(links.select("u", "v", "w"), nodes.select(F.col("node").alias("v"), F.col("c").alias("to")), "v", hot=hubs)
    halfway = keep(to.groupBy("u", "to").agg(F.sum("w").alias("w")))
    both = split_skewed_join(halfway, nodes.select(F.col("node").alias("u"), "c", "volume"), "u", hot=hubs)
    return both.groupBy(F.col("c").alias("u"), F.col("to").alias("v")).agg(F.max("volume").alias("k"), F.sum("w").alias("w"))


def modularity(links: DataFrame, ends: int) -> float:
    """Modularity of the division in which every node of ``links`` is a community."""
    inner = F.coalesce(F.sum(F.when(F.col("u") == F.col("v"), F.col("w"))), F.lit(0))
    parts = links.groupBy("u").agg(F.max("k").alias("k"), inner.alias("inner"))
    return parts.agg(F.sum(F.col("inner") / ends - F.pow(F.col("k") / ends, 2))).first()[0]


def friend_communities(pairs: DataFrame, rounds: int = ROUNDS, max_levels: int = 50) -> DataFrame:
    """``user_id, community_id, community_size`` for every member of the friend ``pairs``.

    ``pairs`` holds each friendship once, as ``user_a, user_b``. The id is the smallest
    member's. Members that no path connects never share a community. The search ends when a
    smaller graph has no better division, and returns the best one found. Where none beats chance, communities are the connected components. Every round is stored in the shared
    scratch folder. The same pairs give the same communities.
    """
    root = new_output_dir(pairs.sparkSession, "communities")
    pairs = pairs.select("user_a", "user_b")
    ends = 2 * pairs.count()
    if not ends:
        return pairs.select(F.col("user_a").alias("user_id"), F.col("user_a").alias("community_id"), F.lit(0).cast("bigint").alias("community_size"))
    degree = keep(degrees(pairs).select(F.col("user_id").alias("u"), F.col("degree").alias("k")))
    both = pairs.toDF("u", "v").union(pairs.select("user_b", "user_a"))
    hubs = heavy_keys(degree, "u", "k")
    links = materialize(split_skewed_join(both, degree, "u", hot=hubs).select("u", "v", "k", F.lit(1).cast("bigint").alias("w")), f"{root}/links")
    members = degree.select(F.col("u").alias("user_id"), F.col("u").alias("node"))
    best, found, turn = 0.0, None, 0
    for level in range(max_levels):
        alone = links.groupBy(F.col("u").alias("node")).agg(F.max("k").alias("k"))
        nodes = materialize(alone.select("node", "k", F.col("node").alias("c"), F.col("k").alias("volume")), f"{root}/{level}/start")
        count = nodes.count()
        for step in range(rounds):
            turn += 1
            after = materialize(_moved(links, nodes, hubs, ends, turn), f"{root}/{level}/moves{turn}")
            nodes, settled = _with_volumes(after, count), after.where("wants").isEmpty()
            if settled:
                break
        links = materialize(_contracted(links, nodes, hubs), f"{root}/{level}/links")
        members = materialize(split_skewed_join(members, nodes.select("node", "c"), "node").select("user_id", F.col("c").alias("node")), f"{root}/{level}/members")
        quality = modularity(links, ends)
        last = (settled and step == 0) or (found is not None and quality < best + LEAST_GAIN)
        if quality > best:
            best, found = quality, members
        if last:
            break
        hubs = hot_keys(links, "v") if count >= MIN_HOT_ROWS else []
    if found is None:
        return connected_components(pairs).toDF("user_id", "community_id", "community_size")
    named = found.groupBy("node").agg(F.min("user_id").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return split_skewed_join(found, named, "node").select("user_id", "community_id", "community_size")
