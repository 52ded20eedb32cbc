"""Friend-graph operators over directed listings ``user_id, friend_id``.

The graph is kept as an edge table, never as per-member arrays, so a member with
millions of friends is spread over many tasks. Mutual friends probe each pair from its
end with the shorter listing. Triangles are listed once each: every edge is directed
from the lower to the higher ``(degree, id)`` end, which bounds every out-degree by the
square root of twice the edge count, and a wedge ``x -> y -> z`` closed by the edge
``x -> z`` is a triangle (Suri and Vassilvitskii, WWW 2011). Results stay exact for hubs
without any cap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small, heavy_keys, hot_keys, split_skewed_join
from quarry.session import keep, new_output_dir
from quarry.sources.adjacency import parse_friend_lists


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Undirected pairs from directed listings, with who lists whom.

    Output ``user_a < user_b``, ``listed_by`` (2 when each lists the other, else 1) and
    ``lister`` (null when both do, else the member who lists the other). ``edges`` must
    be distinct and free of self-listings, as ``parse_friend_lists`` returns them.
    One shuffle on the pair, with partial aggregation before it.
    """
    ends = edges.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        F.col("user_id").alias("src"),
    )
    grouped = ends.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n"), F.min("src").alias("one")
    )
    return grouped.select(
        "user_a",
        "user_b",
        F.col("n").cast("int").alias("listed_by"),
        F.when(F.col("n") == 1, F.col("one")).alias("lister"),
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Pairs ``user_a < user_b`` where each member lists the other: the friendship graph."""
    return friend_pairs(edges).where(F.col("listed_by") == 2).select("user_a", "user_b")


def degrees(pairs: DataFrame) -> DataFrame:
    """``user_id, degree``: the number of friend pairs holding each member."""
    ends = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def oriented_edges(pairs: DataFrame, deg: DataFrame | None = None, hubs: list | None = None) -> DataFrame:
    """Each friend pair once as ``src -> dst``, from the lower to the higher (degree, id).

    ``hubs`` are members with enough pairs to overload a task; their rows join the
    degree table by broadcast (see ``split_skewed_join``). Found from ``deg`` if not given.
    """
    deg = keep(degrees(pairs)) if deg is None else deg
    hubs = heavy_keys(deg, "user_id", "degree") if hubs is None else hubs
    da = deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    joined = split_skewed_join(pairs, da, "user_a", hot=hubs)
    # With hubs, the second join reads ``joined`` twice (hub rows and the rest).
    joined = keep(joined) if hubs else joined
    with_deg = split_skewed_join(joined, db, "user_b", hot=hubs)
    a_first = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") < F.col("user_b"))
    )
    return with_deg.select(
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"),
    )


def triangles(pairs: DataFrame, deg: DataFrame | None = None) -> DataFrame:
    """Every triangle of the friendship graph exactly once, as ``x, y, z``.

    ``x -> y -> z`` is a path of oriented edges and ``x -> z`` closes it. The first join
    meets the in-edges of ``y`` with its few out-edges; for hubs those out-edges are
    broadcast, so a hub's many in-edges stay spread over the tasks that hold them.
    """
    deg = keep(degrees(pairs)) if deg is None else deg
    hubs = heavy_keys(deg, "user_id", "degree")
    o = keep(oriented_edges(pairs, deg, hubs))
    first = o.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    second = o.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    closing = o.select(F.col("src").alias("x"), F.col("dst").alias("z"))
    # A hub has many in-edges but few out-edges: its out-edges are broadcast to the
    # tasks holding its in-edges.
    wedges = split_skewed_join(first, second, "y", hot=hubs)
    return wedges.join(closing, ["x", "z"]).select("x", "y", "z")


def _pairs_and_shared(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All friend pairs, and ``user_a, user_b, m`` for every id ``m`` that both ends list.

    Each pair is probed from the end with the shorter listing (ties by id): that end's
    listings are joined to the pair, then kept when the other end lists the same id.
    Probing from the shorter side bounds the rows by the sum over pairs of the smaller
    listing size, O(m^1.5) for m listings, however large the hubs are.
    """
    pairs = keep(mutual_pairs(edges))
    sizes = keep(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("d")))
    da = sizes.select(F.col("user_id").alias("user_a"), F.col("d").alias("da"))
    db = sizes.select(F.col("user_id").alias("user_b"), F.col("d").alias("db"))
    # Rows per member in each join below are bounded by the member's listing size.
    hubs = heavy_keys(sizes, "user_id", "d")
    joined = split_skewed_join(pairs, da, "user_a", hot=hubs)
    joined = keep(joined) if hubs else joined
    sized = split_skewed_join(joined, db, "user_b", hot=hubs)
    a_probes = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("user_a") < F.col("user_b")))
    probes = sized.select(
        "user_a", "user_b",
        F.when(a_probes, F.col("user_a")).otherwise(F.col("user_b")).alias("probe"),
        F.when(a_probes, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
    )
    probes = keep(probes) if hubs else probes
    listed = edges.select(F.col("user_id").alias("probe"), F.col("friend_id").alias("m"))
    # A hub's long listing is the hot side here: its few probing pairs are broadcast.
    candidates = split_skewed_join(listed, probes, "probe", hot=hubs).where(F.col("m") != F.col("other"))
    confirm = edges.select(F.col("user_id").alias("other"), F.col("friend_id").alias("m"))
    return pairs, candidates.join(confirm, ["other", "m"], "left_semi").select("user_a", "user_b", "m")


def _with_lists(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    lists = shared.groupBy("user_a", "user_b").agg(
        F.array_sort(F.collect_list("m")).alias("mutual_friends")
    )
    out = pairs.join(lists, ["user_a", "user_b"], "left")
    mf = F.coalesce(F.col("mutual_friends"), F.array().cast("array<bigint>"))
    return out.select(
        "user_a", "user_b", mf.alias("mutual_friends"), F.size(mf).cast("bigint").alias("mutual_count")
    )


def mutual_friends(edges: DataFrame) -> DataFrame:
    """For every friend pair, the ids both members list.

    Output ``user_a, user_b, mutual_friends`` (ascending, without the pair itself) and
    ``mutual_count``; pairs with no shared id keep an empty list and 0. A shared id need
    not list either member back.
    """
    return _with_lists(*_pairs_and_shared(edges))


def mutual_counts(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every friend pair, without building the lists."""
    pairs, shared = _pairs_and_shared(edges)
    counts = shared.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("c"))
    return pairs.join(counts, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("c", F.lit(0)).cast("bigint").alias("mutual_count")
    )


def lists_of_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``mutual_friends`` for a few friend pairs ``user_a, user_b``.

    The pairs are broadcast if few enough, so one pass over the listings finds what both
    ends list.
    """
    pairs = pairs.select("user_a", "user_b")
    ends = pairs.select("user_a", "user_b", F.explode(F.array("user_a", "user_b")).alias("user_id"))
    both = (
        edges.join(broadcast_if_small(ends), "user_id")
        .where((F.col("friend_id") != F.col("user_a")) & (F.col("friend_id") != F.col("user_b")))
        .groupBy("user_a", "user_b", F.col("friend_id").alias("m")).agg(F.count(F.lit(1)).alias("c"))
    )
    return _with_lists(pairs, both.where(F.col("c") == 2))


def top_pairs(mutual: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the most mutual friends, ties by ``user_a`` then ``user_b``.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k and a k-row merge; the
    rank is numbered over those k rows only.
    """
    order = [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")]
    top = mutual.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *mutual.columns)


def _request_table(spark, pairs: Iterable[tuple[int, int]] | DataFrame) -> DataFrame:
    if isinstance(pairs, DataFrame):
        req = pairs.toDF("x", "y")
    else:
        rows = [(int(x), int(y)) for x, y in pairs]
        req = spark.createDataFrame(rows, "x bigint, y bigint")
    return (
        req.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"))
        .distinct()
    )


def mutual_friends_of(lines: DataFrame, pairs: Iterable[tuple[int, int]] | DataFrame) -> DataFrame:
    """Mutual friends of requested pairs only, from raw ``user_id, friends`` lines.

    Requests come in either order; repeats and reversals give one row, a pair that is not
    a two-sided friendship or has equal ends gives none. Only the requested members'
    lines are parsed (a literal list becomes a filter the scan applies), and each list is
    handled as rows, so a hub's long list is spread over tasks.
    """
    spark = lines.sparkSession
    req = broadcast_if_small(_request_table(spark, pairs))
    if isinstance(pairs, DataFrame):
        members = req.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct()
        wanted = lines.join(broadcast_if_small(members), "user_id", "left_semi")
    else:
        ids = sorted({int(v) for p in pairs for v in p})
        wanted = lines.where(F.col("user_id").isin(ids))
    edges, _ = parse_friend_lists(wanted)
    side_a = req.join(edges.withColumnRenamed("user_id", "user_a"), "user_a")
    side_b = req.join(edges.withColumnRenamed("user_id", "user_b"), "user_b")
    a_lists_b = side_a.where(F.col("friend_id") == F.col("user_b")).select("user_a", "user_b")
    b_lists_a = side_b.where(F.col("friend_id") == F.col("user_a")).select("user_a", "user_b")
    friends = a_lists_b.join(b_lists_a, ["user_a", "user_b"]).distinct()
    shared = (
        side_a.where((F.col("friend_id") != F.col("user_b")))
        .join(side_b.where(F.col("friend_id") != F.col("user_a")), ["user_a", "user_b", "friend_id"])
        .groupBy("user_a", "user_b")
        .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual_friends"))
    )
    mf = F.coalesce(F.col("mutual_friends"), F.array().cast("array<bigint>"))
    return friends.join(shared, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", mf.alias("mutual_friends"), F.size(mf).cast("bigint").alias("mutual_count")
    )


def profile_text(prefix: str = "") -> F.Column:
    """``first<TAB>last,address,city,state,zip,country,username,birth_date``, as stored."""
    rest = ["last_name", "address", "city", "state", "zip", "country", "username", "birth_date"]
    tail = F.concat_ws(",", *[F.coalesce(F.col(prefix + c), F.lit("")) for c in rest])
    return F.concat(F.coalesce(F.col(prefix + "first_name"), F.lit("")), F.lit("\t"), tail)


def with_profiles(top: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach both members' profiles to k ranked pairs and render the report line.

    The k-row side is broadcast and the profile table is streamed past it. A pair whose
    members lack a profile drops out; nothing takes its place.
    """
    small = F.broadcast(top)
    pa = profiles.select(F.col("user_id").alias("user_a"), profile_text().alias("profile_a"))
    pb = profiles.select(F.col("user_id").alias("user_b"), profile_text().alias("profile_b"))
    joined = pa.join(small, "user_a").join(pb, "user_b")
    line = F.concat_ws(
        "  ", F.col("mutual_count").cast("string"), F.col("profile_a"), F.col("profile_b")
    )
    return joined.select("rank", "user_a", "user_b", "mutual_count", line.alias("line"))


def friend_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree, listed``: two-sided friendships per member and listing size."""
    deg = degrees(mutual_pairs(edges))
    listed = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    return deg.join(listed, "user_id", "left").select(
        "user_id", "degree", F.coalesce(F.col("listed"), F.lit(0)).cast("bigint").alias("listed")
    )


def triangle_stats(edges: DataFrame) -> DataFrame:
    """``user_id, degree, triangles, clustering`` for every member with a friend.

    ``clustering`` is ``2 * triangles / (degree * (degree - 1))``, null below degree 2.
    """
    pairs = keep(mutual_pairs(edges))
    deg = keep(degrees(pairs))
    tri = triangles(pairs, deg)
    per = tri.select(F.explode(F.array("x", "y", "z")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    out = deg.join(per, "user_id", "left").select(
        "user_id", "degree", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )
    clustering = F.when(
        F.col("degree") >= 2,
        2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)),
    )
    return out.select("user_id", "degree", "triangles", clustering.alias("clustering"))


def _shortcut(parent: DataFrame, path: str, max_steps: int = 64) -> DataFrame:
    """Point every member at its root by pointer doubling: ``p <- p(p)`` until stable.

    Each step halves the remaining chain lengths. The join key is the parent, which a
    large tree's root shares with many members, so that root is split out as a hot key.
    """
    spark = parent.sparkSession
    for step in range(max_steps):
        grand = parent.select(F.col("node").alias("p"), F.col("p").alias("pp"))
        jumped = split_skewed_join(parent.select("node", "p"), grand, "p", "left").select(
            "node", F.coalesce("pp", "p").alias("p"), F.col("p").alias("old")
        )
        jumped.write.mode("overwrite").parquet(f"{path}/s{step}")
        parent = spark.read.parquet(f"{path}/s{step}")
        if parent.where(F.col("p") != F.col("old")).limit(1).count() == 0:
            return parent.select("node", "p")
    raise RuntimeError("parent pointers did not settle")


def connected_components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``user_id, component_id, component_size`` with the smallest member id as label.

    Every member keeps a parent pointer, first itself. Each round, every root takes as
    its parent the smallest root it shares an edge with, and then pointer doubling makes
    every member point at its root again. Parents only ever decrease, so roots stay the
    smallest member of their tree, and a round in which no edge joins two trees ends the
    search: the trees are the components. Rounds shrink the number of trees by a
    constant factor in practice, so long chains need few rounds. Each round's pointers
    are written to the shared scratch folder, which keeps plans flat and survives lost
    executors.
    """
    spark = pairs.sparkSession
    root = new_output_dir(spark, "components")
    links = pairs.select(F.col("user_a").alias("u"), F.col("user_b").alias("v")).union(
        pairs.select(F.col("user_b").alias("u"), F.col("user_a").alias("v"))
    )
    links.write.mode("overwrite").parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    hubs = hot_keys(links, "u")
    links.select(F.col("u").alias("node")).distinct().select("node", F.col("node").alias("p")) \
        .write.mode("overwrite").parquet(f"{root}/p0")
    parent = spark.read.parquet(f"{root}/p0")
    for rnd in range(max_rounds):
        pu = parent.select(F.col("node").alias("u"), F.col("p").alias("pu"))
        pv = parent.select(F.col("node").alias("v"), F.col("p").alias("pv"))
        ends = split_skewed_join(split_skewed_join(links, pu, "u", hot=hubs), pv, "v", hot=hubs)
        # Each root hooks under the smallest root across any of its trees' edges.
        hooks = ends.where(F.col("pv") < F.col("pu")).groupBy(F.col("pu").alias("node")).agg(
            F.min("pv").alias("c")
        )
        hooked = parent.join(hooks, "node", "left").select(
            "node", F.least("p", F.coalesce("c", "p")).alias("p"), F.col("c").isNotNull().alias("moved")
        )
        hooked.write.mode("overwrite").parquet(f"{root}/h{rnd}")
        hooked = spark.read.parquet(f"{root}/h{rnd}")
        if hooked.where("moved").limit(1).count() == 0:
            break
        parent = _shortcut(hooked.select("node", "p"), f"{root}/r{rnd}")
    else:
        raise RuntimeError("components did not settle")
    labels = parent.select(F.col("node").alias("u"), F.col("p").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return split_skewed_join(labels, sizes, "label").select(
        F.col("u").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )
