import itertools
import random

from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.sources.adjacency import friend_sets, parse_friend_lists, read_adjacency_text
from quarry.sources.profiles import parse_profiles, read_profiles_text

# A clean graph (0-5) plus a self-listing, a repeated friend and a one-sided listing (10-13).
LINES = [
    (0, "1,2,3,4"), (1, "0,2,3"), (2, "0,1"), (3, "0,1"), (4, "0"), (5, ""),
    (10, "10,11,12,13"), (11, "10,12,12"), (12, "10,11"),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "user_id bigint, friends string")


def mutual_dict(df):
    return {(r["user_a"], r["user_b"]): list(r["mutual_friends"]) for r in df.collect()}


def test_mutual_friends_golden(spark):
    edges, _ = parse_friend_lists(lines_df(spark))
    got = mutual_dict(graph.mutual_friends(edges))
    assert got == {
        (0, 1): [2, 3], (0, 2): [1], (0, 3): [1], (0, 4): [], (1, 2): [0], (1, 3): [0],
        (10, 11): [12], (10, 12): [11], (11, 12): [10],
    }


def test_parse_merges_lines_and_sets_bad_tokens_aside(spark):
    rows = [(7, " 3, 1,,x"), (7, "2,3,"), (7, "7"), (8, None), (9, "n/a,-,1O"), (9, "99999999999999999999")]
    edges, bad = parse_friend_lists(lines_df(spark, rows))
    sets = {r["user_id"]: list(r["friends"]) for r in friend_sets(edges).collect()}
    assert sets == {7: [1, 2, 3]}
    assert sorted((r["user_id"], r["token"]) for r in bad.collect()) == [
        (7, "x"), (9, "-"), (9, "1O"), (9, "99999999999999999999"), (9, "n/a")
    ]


def test_friend_pairs_show_one_sided_listings(spark):
    edges, _ = parse_friend_lists(lines_df(spark))
    got = {(r["user_a"], r["user_b"]): (r["listed_by"], r["lister"]) for r in graph.friend_pairs(edges).collect()}
    assert got[(10, 13)] == (1, 10)
    assert got[(0, 1)] == (2, None)
    assert (10, 10) not in got


def test_top_pairs_and_lookup(spark):
    edges, _ = parse_friend_lists(lines_df(spark))
    top = graph.top_pairs(graph.mutual_friends(edges), 3).collect()
    assert [(r["rank"], r["user_a"], r["user_b"]) for r in top] == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    got = mutual_dict(graph.mutual_friends_of(lines_df(spark), [(1, 0), (2, 3), (0, 1), (4, 4)]))
    assert got == {(0, 1): [2, 3]}


def test_report_line(spark):
    # Two made-up profiles for the report.
    profiles = spark.createDataFrame(
        [(0, "Ada", "Reed", "1 Elm St", "Avon", "OH", "01001", "US", "ada0", "1/2/1990"),
         (1, "Bo", "Lund", "2 Oak St", "Troy", "NY", "02002", "US", "bo1", "3/4/1991")],
        "user_id bigint, first_name string, last_name string, address string, city string, state string,"
        " zip string, country string, username string, birth_date string",
    )
    edges, _ = parse_friend_lists(lines_df(spark))
    top = graph.top_pairs(graph.mutual_friends(edges), 3)
    lines = [r["line"] for r in graph.with_profiles(top, profiles).collect()]
    assert lines == [
        "2  Ada\tReed,1 Elm St,Avon,OH,01001,US,ada0,1/2/1990  Bo\tLund,2 Oak St,Troy,NY,02002,US,bo1,3/4/1991"
    ]


def test_text_readers(spark, scratch):
    with open(f"{scratch}/adj.txt", "w") as f:
        f.write("0\t1,2\n1\t0\n2\t0\n")
    with open(f"{scratch}/users.txt", "w") as f:
        f.write("0,Ada,Reed,1 Elm St,Avon,OH,01001,US,ada0,1/2/1990\n1,Bo,Lund\n")
    edges, _ = parse_friend_lists(read_adjacency_text(spark, f"{scratch}/adj.txt"))
    assert sorted(tuple(r) for r in edges.collect()) == [(0, 1), (0, 2), (1, 0), (2, 0)]
    profiles, short = parse_profiles(read_profiles_text(spark, f"{scratch}/users.txt"))
    assert [r["zip"] for r in profiles.collect()] == ["01001"]
    assert [r["user_id"] for r in short.collect()] == [1]


def hub_graph(seed=11, n=120, hub_share=0.4):
    rng = random.Random(seed)
    adj = {u: set() for u in range(n)}
    for u in range(n):
        for v in rng.sample(range(n), 6):
            if u != v:
                adj[u].add(v)
                if rng.random() < 0.9:
                    adj[v].add(u)
    for v in rng.sample(range(n), int(n * hub_share)):
        if v != 1:
            adj[1].add(v)
            adj[v].add(1)
    return adj


def test_hub_graph_matches_brute_force(spark):
    adj = hub_graph()
    rows = [(u, ",".join(map(str, sorted(fs)))) for u, fs in adj.items()]
    edges, _ = parse_friend_lists(lines_df(spark, rows))
    want = {}
    for a, b in itertools.combinations(sorted(adj), 2):
        if b in adj[a] and a in adj[b]:
            want[(a, b)] = sorted((adj[a] & adj[b]) - {a, b})
    assert mutual_dict(graph.mutual_friends(edges)) == want
    nbr = {u: {v for v in adj[u] if u in adj[v]} for u in adj}
    stats = {r["user_id"]: (r["degree"], r["triangles"]) for r in graph.triangle_stats(edges).collect()}
    for u, ns in nbr.items():
        if ns:
            tri = sum(1 for x, y in itertools.combinations(sorted(ns), 2) if y in nbr[x])
            assert stats[u] == (len(ns), tri)
    total = sum(t for _, t in stats.values())
    assert total % 3 == 0


def test_components_match_brute_force(spark):
    rows = [(1, "2"), (2, "1,3"), (3, "2"), (7, "8"), (8, "7"), (20, "21"), (21, "")]
    edges, _ = parse_friend_lists(lines_df(spark, rows))
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(graph.mutual_pairs(edges)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 2), 8: (7, 2)}


def test_results_do_not_depend_on_partitioning(spark):
    adj = hub_graph(seed=3)
    rows = [(u, ",".join(map(str, sorted(fs)))) for u, fs in adj.items()]
    base = lines_df(spark, rows)
    one = mutual_dict(graph.mutual_friends(parse_friend_lists(base.repartition(1))[0]))
    many = mutual_dict(graph.mutual_friends(parse_friend_lists(base.repartition(7))[0]))
    assert one == many


def test_text_lines_and_single_file_report(spark, scratch):
    from quarry.plans.graph import mutual_line
    from quarry.sinks.files import write_report, write_text

    edges, _ = parse_friend_lists(lines_df(spark))
    mutual = graph.mutual_friends(edges)
    write_text(mutual, f"{scratch}/text", mutual_line())
    write_text(mutual, f"{scratch}/text", mutual_line())  # replaces the earlier output
    lines = sorted(r["value"] for r in spark.read.text(f"{scratch}/text").collect())
    assert "0,1\t2\t2, 3" in lines and "0,4\t0\t" in lines and len(lines) == 9
    top = graph.top_pairs(mutual, 3)
    write_report(top.repartition(3), f"{scratch}/report", F.col("user_b").cast("string"), ["rank"])
    import glob

    parts = glob.glob(f"{scratch}/report/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().split() == ["1", "2", "3"]


def test_lookup_takes_a_table_of_requests(spark):
    requests = spark.createDataFrame([(1, 0), (2, 3), (0, 1), (11, 10), (12, 12)], "x bigint, y bigint")
    from_table = mutual_dict(graph.mutual_friends_of(lines_df(spark), requests))
    from_list = mutual_dict(graph.mutual_friends_of(lines_df(spark), [(1, 0), (2, 3), (0, 1), (11, 10), (12, 12)]))
    assert from_table == from_list == {(0, 1): [2, 3], (10, 11): [12]}


def test_components_on_a_long_chain_with_shuffled_ids(spark):
    ids = list(range(300))
    random.Random(4).shuffle(ids)
    pairs = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in zip(ids, ids[1:])] + [(1000, 1001)],
                                  "user_a bigint, user_b bigint")
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(pairs).collect()}
    assert got == {**{i: (0, 300) for i in range(300)}, 1000: (1000, 2), 1001: (1000, 2)}


def test_counts_and_chosen_lists_equal_the_full_table(spark):
    edges, _ = parse_friend_lists(lines_df(spark))
    full = {(r["user_a"], r["user_b"]): (r["mutual_friends"], r["mutual_count"]) for r in graph.mutual_friends(edges).collect()}
    counts = graph.mutual_counts(edges)
    assert {(r["user_a"], r["user_b"]): r["mutual_count"] for r in counts.collect()} == {p: c for p, (_, c) in full.items()}
    lists = graph.lists_of_pairs(edges, counts)
    assert {(r["user_a"], r["user_b"]): (r["mutual_friends"], r["mutual_count"]) for r in lists.collect()} == full
