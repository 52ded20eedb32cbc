"""URL filtering by rules and, where no rule fits, by trust spread over the link graph.

Only DataFrame operations are used. Hosts with allowed pages are trusted and pass trust on
to the hosts they link to. Hosts with blocked pages are distrusted, and distrust passes back
to the hosts that link to them. Both are personalised PageRank over the same edges, one
forwards and one backwards. A host is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, new_output_dir

STEPS = 12
DAMPING = 0.85
# Part of a host's evidence that must be distrust for the host to be blocked.
THRESHOLD = 0.5

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(F.coalesce(rest, F.lit("")), F.length(host) + 1, F.length(url)), r"^[^?#]*", 0)
    return _lower(host), F.coalesce(path, F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules`` for the hosts that any rule covers: its rules, longest first."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    named = rules.select(F.col("host").alias("suffix"), F.struct(
        (-F.length(F.concat("host", "path"))).alias("order"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    return hosts.where("host <> ''").select("host", F.explode(F.array_distinct(suffixes)).alias("suffix")).join(named, "suffix") \
        .groupBy("host").agg(F.sort_array(F.collect_set("r")).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without ``html`` and with ``host``, ``path``, ``rule``, ``verdict`` and ``distrust``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains where the URL's path starts with the rule's; the longest
    wins, then the first in text order. ``rule`` is its host and path, null if none fits.
    Other pages get their host's verdict from the link graph; ``distrust`` is the part of
    the host's evidence against it, null without evidence, which allows. A null URL or one
    without ``://`` has an empty host and path and is allowed. Columns of ``pages`` with the
    names of results are replaced. Repeated rows are judged alike.

    The graph has an edge for each pair of hosts with links between them, weighed by the
    number of pages, and one each way between a host and its parent domain, if that is a host too.
    """
    root = new_output_dir(pages.sparkSession, "urls")
    results = ("host", "path", "rule", "verdict", "distrust")
    kept = [c for c in pages.columns if c != html and c not in results]
    host, path = url_parts(F.col(url))
    links = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(_LINK), F.lit(1)), _lower))
    parsed = materialize(pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path"), links.alias("_links")),
                         f"{root}/pages")
    hosts = parsed.select("host").distinct()
    fitting = host_rules(hosts, rules).withColumnRenamed("host", "_host")
    ruled = parsed.join(fitting, F.col("host") == F.col("_host"), "left") \
        .withColumn("_rule", F.try_element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(1)))
    ruled = materialize(ruled.drop("_host", "rules", "_links"), f"{root}/ruled")

    seeds = ruled.where("_rule is not null").groupBy("host", F.col("_rule.verdict").alias("kind")).agg(F.count("*").alias("n"))
    scores = spread(seeds, _edges(parsed), f"{root}/steps")
    distrust = F.col("block") / (F.col("allow") + F.col("block"))
    judged = scores.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k)
                                          for k in ("allow", "block"))) \
        .where("allow + block > 0").select(F.col("host").alias("_host"), F.round(distrust, 9).alias("distrust"))
    own = F.when(F.col("distrust") > THRESHOLD, "block").otherwise("allow")
    return ruled.join(judged, F.col("host") == F.col("_host"), "left").select(
        *(F.col(f"`{c}`") for c in kept), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "distrust")


def _edges(parsed: DataFrame) -> DataFrame:
    """``source, target, n``: links between different hosts, and each host with its parent domain if that is a host."""
    linked = parsed.select(F.col("host").alias("source"), F.explode("_links").alias("target")) \
        .groupBy("source", "target").agg(F.count("*").alias("n"))
    hosts = parsed.select("host").union(linked.select("target")).distinct()
    # A parent that is no host of its own may be a public suffix, which says nothing about its hosts.
    parent = hosts.where(F.instr("host", ".") > 0) \
        .select(F.col("host").alias("source"), F.expr("substring(host, instr(host, '.') + 1)").alias("target"), F.lit(1).alias("n")) \
        .join(hosts.select(F.col("host").alias("target")), "target", "left_semi").select("source", "target", "n")
    back = parent.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    return linked.union(parent).union(back).where("source <> target and source <> '' and target <> ''")


def spread(seeds: DataFrame, edges: DataFrame, path: str, steps: int = STEPS) -> DataFrame:
    """``kind, host, score``: seeds ``(host, kind, n)`` spread by personalised PageRank.

    ``allow`` follows the edges and ``block`` goes against them; a seed page counts the same
    for either. Each step is one join and
    one sum, pre-aggregated before the shuffle; every few steps the scores are stored.
    """
    both = edges.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
        edges.select(F.lit("block").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n"))
    sums = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    moves = materialize(both.join(sums, ["kind", "host"]).select("kind", "host", "to", (DAMPING * F.col("n") / F.col("total")).alias("p")),
                        f"{path}/moves")
    total = seeds.agg(F.sum("n")).first()[0] or 1
    start = materialize(seeds.select("kind", "host", (F.col("n") / total).alias("score")), f"{path}/seeds")
    scores = start
    for step in range(1, steps + 1):
        passed = scores.join(moves, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("p")).alias("score"))
        again = start.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score"))
        scores = passed.union(again).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0 or step == steps:
            scores = materialize(scores, f"{path}/{step}")
    return scores
