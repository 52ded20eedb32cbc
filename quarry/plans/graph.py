"""Friend-graph jobs: read the stored tables under ``folder``, write results, return them.

Each job takes the folder holding ``friend_lists.parquet`` (and ``user_profiles.parquet``)
and an output folder; without one it writes under the session's shared scratch root.
Results are written once and read back, so the returned DataFrame does not recompute
the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import array_text
from quarry.operators import graph
from quarry.operators.communities import friend_communities
from quarry.operators.suggestions import suggest_friends
from quarry.session import materialize, new_output_dir, read_table, releases_caches
from quarry.sinks.files import write_report, write_text
from quarry.sources.adjacency import friend_sets, parse_friend_lists, split_adjacency_lines
from quarry.sources.profiles import parse_profiles, split_profile_lines

# Pairs the original pair-lookup job asked about.
DEFAULT_LOOKUP_PAIRS = ((0, 4), (20, 22939), (1, 29826), (6222, 19272), (28041, 28056))


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_output_dir(spark, name)


def parsed_edges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse ``friend_lists`` once into stored directed listings, quarantining bad tokens."""
    out = _out(spark, out, "friend_edges")
    edges, bad = parse_friend_lists(read_table(spark, folder, "friend_lists"))
    bad.write.mode("overwrite").parquet(f"{out}/bad_tokens")
    return materialize(edges, f"{out}/edges")


@releases_caches
def friend_lists_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean adjacency: one sorted friend set per member; bad tokens go to quarantine."""
    out = _out(spark, out, "friend_lists")
    edges = parsed_edges(spark, folder, out)
    return materialize(friend_sets(edges), f"{out}/adjacency")


@releases_caches
def profiles_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed profiles, one per member; incomplete records go to quarantine."""
    out = _out(spark, out, "profiles")
    profiles, incomplete = parse_profiles(read_table(spark, folder, "user_profiles"))
    incomplete.write.mode("overwrite").parquet(f"{out}/incomplete")
    return materialize(profiles, f"{out}/profiles")


@releases_caches
def friend_pairs_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Undirected pairs with ``listed_by`` and ``lister``."""
    out = _out(spark, out, "friend_pairs")
    return materialize(graph.friend_pairs(parsed_edges(spark, folder, out)), f"{out}/table")


@releases_caches
def mutual_friends_from_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Mutual friends of every friend pair from ``user_id, friends`` lines of any source,
    such as ``sources.adjacency.read_adjacency_text``; lines without a user id are dropped."""
    out = _out(spark, out, "mutual_friends")
    edges, bad = parse_friend_lists(lines.where(F.col("user_id").isNotNull()))
    bad.write.mode("overwrite").parquet(f"{out}/bad_tokens")
    edges = materialize(edges, f"{out}/edges")
    return materialize(graph.mutual_friends(edges), f"{out}/table")


@releases_caches
def mutual_friends_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mutual friends of every friend pair, stored as a table and as text lines.

    Text lines read ``a,b<TAB>count<TAB>m1, m2, ...`` and replace earlier output.
    """
    out = _out(spark, out, "mutual_friends")
    mutual = materialize(graph.mutual_friends(parsed_edges(spark, folder, out)), f"{out}/table")
    write_text(mutual, f"{out}/text", mutual_line())
    return mutual


def mutual_line() -> F.Column:
    """``a,b<TAB>count<TAB>m1, m2, ...`` for a row of mutual friends."""
    return F.concat(
        F.col("user_a").cast("string"), F.lit(","), F.col("user_b").cast("string"), F.lit("\t"),
        F.col("mutual_count").cast("string"), F.lit("\t"), array_text(F.col("mutual_friends")),
    )


@releases_caches
def top_pairs_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """The k pairs with the most mutual friends, also written as text lines in rank order."""
    out = _out(spark, out, "top_pairs")
    edges = parsed_edges(spark, folder, out)
    # Counts settle the order; only the chosen pairs need their lists.
    chosen = materialize(graph.top_pairs(graph.mutual_counts(edges), k), f"{out}/chosen")
    top = materialize(graph.top_pairs(graph.lists_of_pairs(edges, chosen), k), f"{out}/table")
    line = F.concat_ws(
        "\t", F.col("rank").cast("string"),
        F.concat(F.col("user_a").cast("string"), F.lit(","), F.col("user_b").cast("string")),
        F.col("mutual_count").cast("string"), array_text(F.col("mutual_friends")),
    )
    write_report(top, f"{out}/text", line, ["rank"])
    return top


@releases_caches
def lookup_job(spark: SparkSession, folder: str,
               pairs: Iterable[tuple[int, int]] = DEFAULT_LOOKUP_PAIRS) -> DataFrame:
    """Mutual friends of the requested pairs only."""
    out = new_output_dir(spark, "lookup")
    return materialize(graph.mutual_friends_of(read_table(spark, folder, "friend_lists"), list(pairs)), out)


@releases_caches
def profile_report_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Top k pairs with both members' profiles, written as one ordered text file."""
    out = _out(spark, out, "pairs_report")
    return _profile_report(parsed_edges(spark, folder, out), read_table(spark, folder, "user_profiles"), out, k)


def _profile_report(edges: DataFrame, profiles: DataFrame, out: str, k: int) -> DataFrame:
    top = materialize(graph.top_pairs(graph.mutual_counts(edges), k), f"{out}/top")
    # At most two members a pair: a literal filter that the scan of the profiles applies.
    members = {member for row in top.collect() for member in (row["user_a"], row["user_b"])}
    chosen, _ = parse_profiles(profiles.where(F.col("user_id").isin(sorted(members))))
    report = materialize(graph.with_profiles(top, chosen), f"{out}/table")
    write_report(report, f"{out}/report", "line", ["rank"])
    return report


@releases_caches
def text_files_report(spark: SparkSession, friends: str, profiles: str, out: str | None = None, k: int = 10) -> DataFrame:
    """The report of ``profile_report_job`` from text files: tab-separated friend lines and
    comma-separated profile lines, without headers.

    Malformed lines of both files are stored under ``out``, apart from the report.
    """
    out = _out(spark, out, "text_report")
    lines, bad_friends = split_adjacency_lines(spark.read.text(friends))
    members, bad_profiles = split_profile_lines(spark.read.text(profiles))
    bad_friends.write.mode("overwrite").text(f"{out}/malformed_friends")
    bad_profiles.write.mode("overwrite").text(f"{out}/malformed_profiles")
    edges, bad_tokens = parse_friend_lists(lines)
    bad_tokens.write.mode("overwrite").parquet(f"{out}/bad_tokens")
    return _profile_report(materialize(edges, f"{out}/edges"), members, out, k)


@releases_caches
def degrees_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "degrees")
    return materialize(graph.friend_degrees(parsed_edges(spark, folder, out)), f"{out}/table")


@releases_caches
def triangles_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "triangles")
    return materialize(graph.triangle_stats(parsed_edges(spark, folder, out)), f"{out}/table")


@releases_caches
def components_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "components")
    pairs = materialize(graph.mutual_pairs(parsed_edges(spark, folder, out)), f"{out}/pairs")
    return materialize(graph.connected_components(pairs), f"{out}/components")


@releases_caches
def suggestions_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """For each member, the k members they don't list who share the most friends with them."""
    out = _out(spark, out, "suggestions")
    return materialize(suggest_friends(parsed_edges(spark, folder, out), k), f"{out}/table")


@releases_caches
def communities_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Members divided into communities of people who are mostly friends with each other."""
    out = _out(spark, out, "communities")
    pairs = materialize(graph.mutual_pairs(parsed_edges(spark, folder, out)), f"{out}/pairs")
    return materialize(friend_communities(pairs), f"{out}/table")
