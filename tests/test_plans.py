"""Physical-plan checks: built-in expressions only, top-k as a bounded sort, pushed filters."""

import pytest

from quarry.operators import graph
from quarry.plans import graph as graph_jobs
from quarry.plans import numbers, posts, ratings
from quarry.session import read_table
from quarry.sources.adjacency import parse_friend_lists

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [posts.documents_job, posts.place_counts_job, posts.post_lines_job, ratings.rating_stats_job,
     ratings.tag_genre_average_job, numbers.min_max_median_by_source_job, graph_jobs.mutual_friends_job],
)
def test_no_python_on_default_paths(spark, data_dir, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_pairs_is_a_bounded_sort(spark, data_dir):
    edges, _ = parse_friend_lists(read_table(spark, f"{data_dir}/sf0.001", "friend_lists"))
    plan = plan_text(graph.top_pairs(graph.mutual_friends(edges), 10))
    assert "TakeOrderedAndProject" in plan


def test_lookup_scan_reads_only_requested_members(spark, data_dir):
    df = graph.mutual_friends_of(read_table(spark, f"{data_dir}/sf0.001", "friend_lists"), [(35, 127)])
    plan = plan_text(df)
    assert "PushedFilters: [In(user_id" in plan or "PushedFilters: [IsNotNull(user_id), In(user_id" in plan


def test_tag_filter_reaches_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    from quarry.operators.ratings import ratings_for_tag_and_genre

    df = ratings_for_tag_and_genre(*(read_table(spark, folder, n) for n in ("movies", "ratings", "tags")),
                                   "action", "Thriller")
    plan = plan_text(df)
    assert "EqualTo(tag,action)" in plan
    assert "StringContains(genres,Thriller)" in plan
