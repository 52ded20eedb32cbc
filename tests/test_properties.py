"""Properties that hold for any input of the right shape."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.sources.adjacency import parse_friend_lists


@settings(max_examples=4, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1, max_size=60))
def test_mutual_counts_are_three_times_the_triangles(spark, edges):
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    adj = {}
    for a, b in und:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    rows = [(u, ",".join(map(str, sorted(fs)))) for u, fs in adj.items()]
    if not rows:
        return
    parsed, _ = parse_friend_lists(spark.createDataFrame(rows, "user_id bigint, friends string"))
    total = graph.mutual_friends(parsed).agg(F.coalesce(F.sum("mutual_count"), F.lit(0))).first()[0]
    tri = sum(1 for a, b, c in itertools.combinations(sorted(adj), 3)
              if b in adj[a] and c in adj[a] and c in adj[b])
    assert total == 3 * tri
    per_member = graph.triangle_stats(parsed).agg(F.coalesce(F.sum("triangles"), F.lit(0))).first()[0]
    assert per_member == 3 * tri


text = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126).map(str) | st.sampled_from(["\n", "\r", "\t", "#", "@"]),
               max_size=40)


def test_summaries_do_not_depend_on_partitioning(spark, data_dir):
    from quarry.operators import stats
    from quarry.operators.ratings import rating_stats
    from quarry.session import read_table
    from quarry.sources.numbers import parse_number_lines

    folder = f"{data_dir}/sf0.001"
    values, _ = parse_number_lines(read_table(spark, folder, "number_lines"))
    movies, ratings = read_table(spark, folder, "movies"), read_table(spark, folder, "ratings")

    def run(parts):
        v = values.repartition(parts)
        med = sorted(tuple(r) for r in stats.exact_median(v, "x", "source").collect())
        mom = sorted(tuple(r) for r in stats.moments(v, "x", "source").collect())
        rs = sorted(tuple(r) for r in rating_stats(movies, ratings.repartition(parts)).collect())
        return med, mom, [r[:2] + r[4:] for r in rs]

    assert run(1) == run(5)
