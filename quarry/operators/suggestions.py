"""People a member may know: who shares the most friends with them, exactly, whatever the hubs.

Two members share a friend when that friend stands between them, and a friend of d members
stands between d * d / 2 pairs. That is affordable for all but a few hubs. What hubs add
follows from a bitmap of the hubs that each member is friends with: the number of hubs two
members share is the number of common bits. Pairs that only hubs connect are never written.
Members with equal bitmaps have the same ranking of such partners, so each bitmap gets one
short list, and only members who list most of it need a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import degrees, mutual_pairs
from quarry.operators.joins import MIN_HOT_ROWS, heavy_keys, pairs_within, split_skewed_join
from quarry.session import keep, materialize, new_output_dir

# Most members treated as hubs, the largest ones. There may be as many bitmaps as sets of hubs.
MAX_HUBS = 12

# Fewest friends of a hub: others stand between few enough pairs to write them.
HUB_DEGREE = 200

# About how many pairs with a shared friend one task makes or counts, so that it holds few at any size.
TASK_PAIRS = 1_000_000

# How much longer lists get for members who already know everyone on theirs.
LONGER = 16


def _shared_hubs(a: str, b: str):
    return F.bit_count(F.coalesce(a, F.lit(0)).bitwiseAND(F.coalesce(b, F.lit(0))))


def _first(rows: DataFrame, by: str | list, order: list, k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def suggest_friends(edges: DataFrame, k: int = 10, max_hubs: int = MAX_HUBS, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``user_id, rank, candidate_id, mutual_count``: at most ``k`` suggestions for each member.

    ``edges`` are distinct listings without self-listings. A candidate shares at least one
    two-sided friend with the member, who does not list them. Most shared friends come
    first, ties by the smaller id. The result is the same for any ``max_hubs`` and ``hub_degree``.
    """
    out = new_output_dir(edges.sparkSession, "suggestions")
    pairs = keep(mutual_pairs(edges))
    sizes = keep(degrees(pairs))
    largest = sizes.where(F.col("degree") >= hub_degree).orderBy(F.desc("degree"), "user_id").limit(max_hubs)
    hubs = [r.user_id for r in largest.collect()]
    between = F.when(~F.col("user_id").isin(hubs), F.col("degree") * (F.col("degree") - 1))
    friendships, pairs_met = (n or 0 for n in sizes.agg(F.sum("degree"), F.sum(between)).first())
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, -(-pairs_met // TASK_PAIRS))
    ends = F.explode(F.array(F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("m")),
                             F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("m")))).alias("e")
    friends = pairs.select(ends).select("e.*")
    listed = edges.select("user_id", F.col("friend_id").alias("candidate_id"))

    order = [F.desc("mutual_count"), F.asc("candidate_id")]
    near = None
    others = friends.withColumn("hubs", F.lit(0).cast("long"))
    if hubs:
        bit = F.element_at(F.create_map(*(F.lit(x) for i, h in enumerate(hubs) for x in (h, 1 << i))), F.col("m"))
        near = materialize(friends.where(F.col("m").isin(hubs)).groupBy("user_id").agg(F.bit_or(bit.cast("long")).alias("hubs")), f"{out}/near")
        others = friends.where(~F.col("m").isin(hubs)).join(near, "user_id", "left")
    # A member's candidates are counted and ranked in one task, after the only shuffle of pairs. Members with
    # a whole task's share of friends are dealt out by candidate. Whom a member lists comes along, without shared hubs.
    dealt = F.col("user_id").isin(heavy_keys(sizes, "user_id", "degree", max(MIN_HOT_ROWS, friendships // tasks)))
    met = pairs_within(others, "m", "user_id", both_ways=True, tasks=tasks).select(
        F.col("user_id_a").alias("user_id"), F.col("user_id_b").alias("candidate_id"), _shared_hubs("hubs_a", "hubs_b").alias("shared_hubs"))
    counted = met.unionByName(listed.withColumn("shared_hubs", F.lit(None).cast("int"))) \
        .withColumn("part", F.when(dealt, F.pmod(F.xxhash64("candidate_id"), F.lit(tasks))).otherwise(0)) \
        .repartition(tasks, "user_id", "part").groupBy("user_id", "part", "candidate_id") \
        .agg((F.count(F.lit(1)) + F.max("shared_hubs")).alias("mutual_count"), F.max(F.isnull("shared_hubs")).alias("listed")) \
        .where(~F.col("listed"))
    counted = _first(counted, ["user_id", "part"], order, k).select("user_id", "candidate_id", "mutual_count")
    if not hubs:
        return _first(counted, "user_id", order, k).select("user_id", "rank", "candidate_id", "mutual_count")
    found = [counted]

    waiting, length = near, 4 * k
    while waiting.limit(1).count():
        lists = materialize(_lists(waiting, near, length), f"{out}/lists{length}")
        offers = split_skewed_join(waiting, lists, "hubs").select("user_id", "candidate_id", "mutual_count") \
            .join(listed, ["user_id", "candidate_id"], "left_anti").where(F.col("user_id") != F.col("candidate_id"))
        offers = materialize(_first(offers, "user_id", order, k), f"{out}/offers{length}")
        found.append(offers.select("user_id", "candidate_id", "mutual_count"))
        # Whoever has fewer than k and a list that was cut short gets a longer one.
        enough = offers.where(F.col("rank") == k).select("user_id")
        cut = lists.groupBy("hubs").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == length).select("hubs")
        waiting = materialize(waiting.join(enough, "user_id", "left_anti").join(F.broadcast(cut), "hubs", "left_semi"), f"{out}/waiting{length}")
        length *= LONGER
    # Offers count shared hubs only. A candidate may come again with all shared friends, or from
    # a longer list; the largest count is the full one for whoever is among the first k.
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    every = every.groupBy("user_id", "candidate_id").agg(F.max("mutual_count").alias("mutual_count"))
    return _first(every, "user_id", order, k).select("user_id", "rank", "candidate_id", "mutual_count")


def _lists(waiting: DataFrame, near: DataFrame, length: int) -> DataFrame:
    """For each bitmap of ``waiting``, the first ``length`` members by shared hubs, then id."""
    firsts = _first(near, "hubs", [F.asc("user_id")], length).select(F.col("hubs").alias("other"), F.col("user_id").alias("candidate_id"))
    kinds = waiting.select("hubs").distinct().join(F.broadcast(near.select(F.col("hubs").alias("other")).distinct()),
                                                   F.col("hubs").bitwiseAND(F.col("other")) != 0)
    ranked = firsts.join(F.broadcast(kinds), "other").withColumn("mutual_count", _shared_hubs("hubs", "other").cast("long"))
    return _first(ranked, "hubs", [F.desc("mutual_count"), F.asc("candidate_id")], length).select("hubs", "candidate_id", "mutual_count")
