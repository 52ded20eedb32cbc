"""Mixing sources to target weights along a curriculum, with DataFrame operations only.

Each source has a weight that changes over the training run. The integral of its weight is
its share of the training words; a source that is too small for its share repeats, up to a
number of passes, and what it cannot give goes to the others. Laid end to end, a source's
documents meet its cumulative demand for words, and inverting that demand gives each
document its moment in the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import materialize, new_output_dir

# Each source's documents are summed up in this many hashed runs, so that the order within
# a source, however large, needs no single sorted list.
RUNS = 4096


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_passes: float, min_passes: float = 0.0) -> DataFrame:
    """Add ``target`` words to ``sources (source_size, weight_start, weight_end, ...)``.

    Targets are in proportion to the mean weight and add up to ``share`` of all words, but
    each stays between ``min_passes`` and ``max_passes`` times its source's size; the rest
    is shared again by weight. Sources without a positive weight get their minimum.

    The common factor of all weights is found exactly: as it grows, each target leaves its
    minimum at one value and stops at its maximum at another, and between those values the
    total grows in a straight line.
    """
    weight = F.greatest(F.coalesce((F.col("weight_start") + F.col("weight_end")) / 2, F.lit(0.0)), F.lit(0.0))
    least, most = F.col("source_size") * min_passes, F.col("source_size") * max_passes
    wanted, floor = sources.agg(F.sum("source_size") * float(share), F.sum(least)).first()
    bend = lambda limit, slope, base: F.struct(
        (limit / F.col("w")).alias("factor"), slope.alias("slope"), base.cast("double").alias("base"))
    bends = sources.withColumn("w", weight).where("w > 0").select(F.explode(F.array(
        bend(least, F.col("w"), -least), bend(most, -F.col("w"), most))).alias("b")) \
        .groupBy("b.factor").agg(F.sum("b.slope").alias("slope"), F.sum("b.base").alias("base"))
    so_far = Window.orderBy("factor")
    lines = bends.select("factor", F.sum("slope").over(so_far).alias("slope"), F.sum("base").over(so_far).alias("base"))
    reached = lines.where(F.col("base") + F.lit(floor or 0.0) + F.col("slope") * F.col("factor") <= F.lit(wanted or 0.0))
    line = reached.agg(F.max_by(F.struct("factor", "slope", "base"), "factor").alias("l")).select("l.*").first()
    factor = 0.0
    if line.factor is not None:
        rest = wanted - floor - line.base
        factor = rest / line.slope if line.slope > 1e-9 else line.factor
    return sources.withColumn("target", F.least(F.greatest(F.lit(factor) * weight, least), most).cast("double"))


def _source_key(source: str) -> Column:
    """A source as text that is never null, so that joins and windows share one shuffle of the documents."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source")


def curriculum(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_passes: int = 2, min_passes: float = 0.0,
               key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: how many of its words the mix takes, and when.

    ``weights`` gives each value of ``source`` (null is a source too) a ``weight_start`` and
    a ``weight_end``; the weight changes in a straight line over the run. Sources it does
    not name have weight 0. Returns ``docs`` without ``text`` and with

    * ``size``: words of the whole text, 0 for null; ``source_size`` and ``target``, the
      words of the source and how many of them the mix wants (see ``source_targets``);
    * ``runs``: for each pass that takes the document ``pass`` (from 0), ``taken`` words and
      ``position``, the moment from 0 to 1 at which it starts; ``taken``: their sum.

    A source's documents come in the order of a hash of key and text, so reruns agree. The
    last document of a source is taken in part, so sources meet their targets to the word.
    Documents without words have one run of 0 words if ``min_passes`` is at least 1, else
    none. Columns of ``docs`` with the names of results are replaced.
    """
    results = ("size", "source_size", "target", "runs", "taken")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in results]
    sized = docs.select(*kept, word_count(F.col(text)).alias("size"), F.xxhash64(key, text).alias("_order"),
                        _source_key(source)).withColumn("_run", F.pmod("_order", F.lit(RUNS)))
    sized = materialize(sized, new_output_dir(docs.sparkSession, "mix-sizes"))

    runs = sized.groupBy("_source", "_run").agg(F.sum("size").alias("run_size"))
    before = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("run_start", F.coalesce(F.sum("run_size").over(before), F.lit(0)))
    own = weights.select(_source_key(source), F.col("weight_start").cast("double").alias("weight_start"),
                         F.col("weight_end").cast("double").alias("weight_end"))
    sources = runs.groupBy("_source").agg(F.sum("run_size").alias("source_size"))
    sources = materialize(sources.join(own, "_source", "left"), new_output_dir(docs.sparkSession, "mix-sources"))
    targets = source_targets(sources, share, max_passes, min_passes)
    runs = runs.join(targets, "_source").select("_source", "_run", "run_start", "source_size", "target", "weight_start", "weight_end")

    within = Window.partitionBy("_source", "_run").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_start", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(runs, ["_source", "_run"]) \
        .withColumn("_start", F.col("_start") + F.col("run_start"))

    def one_pass(number: Column) -> Column:
        start = F.col("_start") + number * F.col("source_size")
        taken = F.greatest(F.least(F.round("target").cast("long") - start, F.col("size")), F.lit(0))
        return F.struct(number.cast("int").alias("pass"), taken.alias("taken"), _moment(start).alias("position"))

    whole = (F.col("size") == 0) & F.lit(min_passes >= 1)
    taken_runs = F.filter(F.array(*(one_pass(F.lit(i)) for i in range(max_passes))),
                          lambda r: (r["taken"] > 0) | (whole & (r["pass"] == 0)))
    placed = placed.withColumn("runs", taken_runs)
    total = F.aggregate("runs", F.lit(0).cast("long"), lambda sum_, r: sum_ + r["taken"])
    return placed.select(*kept, "size", "source_size", "target", "runs", total.alias("taken"))


def _moment(start: Column) -> Column:
    """When a source's demand reaches word ``start``: the integral of its weight, inverted.

    With weights a and b at the ends, demand up to t is a t + (b - a) t^2 / 2 in proportion.
    """
    a = F.greatest(F.coalesce("weight_start", F.lit(0.0)), F.lit(0.0))
    b = F.greatest(F.coalesce("weight_end", F.lit(0.0)), F.lit(0.0))
    demand = F.least(start / F.greatest("target", F.lit(1.0)), F.lit(1.0)) * (a + b) / 2
    root = a + F.sqrt(F.greatest(a * a + 2 * (b - a) * demand, F.lit(0.0)))
    return F.when(root > 0, 2 * demand / root).otherwise(0.0)


def in_training_order(plan: DataFrame, key: str = "doc_id", position: str = "position", words: str = "run_taken") -> DataFrame:
    """The rows of ``plan`` as the mix takes them: one per document and pass, range-sorted by position.

    ``words`` are those that this pass takes.

    ``plan`` is the result of ``curriculum``, with all columns of the documents that are
    wanted here. Documents it never takes are left out.
    """
    kept = [F.col(f"`{c}`") for c in plan.columns if c not in ("runs", position, words)]
    return plan.select(*kept, F.explode("runs").alias("_r")) \
        .select(*kept, F.col("_r.position").alias(position), F.col("_r.taken").alias(words)).orderBy(position, key)


def with_places(mix: DataFrame, place: str = "place") -> DataFrame:
    """Add each row's number in the mix, from 0. ``mix`` is stored in training order and read back."""
    stored = mix.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return stored.join(F.broadcast(files), "_file").withColumn(place, F.col("_first") + F.col("_row")).drop("_file", "_row", "_first")
