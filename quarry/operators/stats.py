"""Numeric summaries: moments, mean and variance, extremes, exact medians and quantiles.

Sums are exact: values are widened to ``decimal(38,0)`` before adding or squaring, so
64-bit inputs never wrap. Every summary is an aggregation with partial aggregation
before the shuffle, so a group holding a third of all rows costs one small row per
task rather than one overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.session import keep

WIDE = "decimal(38,0)"


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def moments(df: DataFrame, col: str = "x", by: str | Sequence[str] = ()) -> DataFrame:
    """``n, total, total_sq`` per group: count, exact sum and exact sum of squares.

    The result is a mergeable summary: summing the three columns of two summaries gives
    the summary of both inputs (see ``merge_moments``).
    """
    keys = _by(by)
    x = F.col(col).cast(WIDE)
    grouped = df.where(F.col(col).isNotNull()).groupBy(*keys)
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).cast(WIDE).alias("total"),
        F.sum(x * x).cast(WIDE).alias("total_sq"),
    )
    return out


def merge_moments(stored: DataFrame, update: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Upsert ``update`` into ``stored`` by key: matching rows add up, others pass through."""
    keys = _by(by)
    both = stored.select(*keys, "n", "total", "total_sq").unionByName(
        update.select(*keys, "n", "total", "total_sq")
    )
    return both.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").cast(WIDE).alias("total"),
        F.sum("total_sq").cast(WIDE).alias("total_sq"),
    )


def mean_variance(df: DataFrame, col: str = "x", by: str | Sequence[str] = (),
                  integer: bool = False) -> DataFrame:
    """Mean and population variance (divisor n) per group; empty input gives nulls.

    ``integer=True`` gives the truncating integer-arithmetic form instead (see
    ``mean_variance_integer``).
    """
    keys = _by(by)
    if integer:
        return mean_variance_integer(df, col, keys)
    # Deviations from the whole part q of the mean are exact and small wherever the variance
    # is, so squares of large, close values never cancel and none overflows.
    x = F.col(col).cast(WIDE)
    sums = df.where(x.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(x).cast(WIDE).alias("total"))
    sums = sums.withColumn("q", F.expr("total div n").cast(WIDE))
    named = broadcast_if_small(sums.select(*(F.col(k).alias(f"_{k}") for k in keys), "q"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    apart = (x - F.col("q")).cast("double")
    squares = df.where(x.isNotNull()).join(named, same or None).groupBy(*keys).agg(F.sum(apart * apart).alias("squares"))
    out = sums.join(squares.select(*(F.col(k).alias(f"_{k}") for k in keys), "squares"), same or None, "left")
    n = F.col("n").cast("double")
    rest = (F.col("total") - F.col("q") * F.col("n").cast(WIDE)).cast("double") / n
    return out.select(
        *keys,
        "n",
        F.when(F.col("n") > 0, F.col("total").cast("double") / n).alias("mean"),
        F.when(F.col("n") > 0, F.col("squares") / n - rest * rest).alias("variance"),
    )


_CHUNK = 10**9


def big(v: int) -> Column:
    """An exact integer literal as decimal(38,0)."""
    return F.expr(f"CAST('{int(v)}' AS DECIMAL(38,0))")


def _with_trunc_div(df: DataFrame, a: str, n: str, out: str) -> DataFrame:
    """Add ``out = a / n`` truncated toward zero, exactly, for decimal(38,0) ``a`` and ``n > 0``.

    Spark's ``div`` returns a 64-bit result and decimal division keeps only 32 integer
    digits, so this is long division in base 10^9: each step divides a remainder below
    ``n * 10^9`` by ``n`` for one quotient digit, then corrects the digit in case the
    rounded decimal quotient reached the next integer. One projection per step keeps the
    expressions small.
    """
    cols = df.columns
    aa = F.abs(F.col(a)).cast(WIDE)
    nn = F.col(n).cast(WIDE)
    bounds = [10 ** (9 * i) for i in range(5)]
    digits = [((aa - aa % big(bounds[4])) / big(bounds[4])).cast(WIDE)]
    for i in (3, 2, 1, 0):
        upper, lower = big(bounds[i + 1]), big(bounds[i])
        digits.append(((aa % upper - aa % lower) / lower).cast(WIDE))
    step = df.select(*cols, *[d.alias(f"_d{k}") for k, d in enumerate(digits)],
                     big(0).alias("_rem"), big(0).alias("_quot"))
    for k in range(len(digits)):
        step = step.withColumn("_cur", F.col("_rem") * big(_CHUNK) + F.col(f"_d{k}"))
        step = step.withColumn("_qd", F.floor(F.col("_cur") / nn).cast(WIDE))
        step = step.withColumn(
            "_qd", F.when(F.col("_qd") * nn > F.col("_cur"), F.col("_qd") - 1).otherwise(F.col("_qd"))
        )
        step = step.withColumn("_rem", (F.col("_cur") - F.col("_qd") * nn).cast(WIDE))
        step = step.withColumn("_quot", (F.col("_quot") * big(_CHUNK) + F.col("_qd")).cast(WIDE))
    signed = F.when(F.col(a) < 0, -F.col("_quot")).otherwise(F.col("_quot")).cast(WIDE)
    return step.select(*cols, F.when(F.col(n) > 0, signed).alias(out))


def mean_variance_integer(df: DataFrame, col: str = "x", by: str | Sequence[str] = ()) -> DataFrame:
    """Integer-arithmetic mean and variance, with quotients truncated toward zero.

    ``mean_int = T div n`` and ``variance_int = (S div n) - mean_int^2`` on exact
    integers, so ``1, 2, 3, 4`` gives 2 and 3. Empty input gives nulls.
    """
    keys = _by(by)
    # Squares are summed in two parts, S = high * 10^19 + low, as S itself may pass 38 digits.
    x, unit = F.col(col).cast(WIDE), big(10**19)
    low = ((x * x).cast(WIDE) % unit).cast(WIDE)
    m = df.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).cast(WIDE).alias("total"),
        F.sum((((x * x).cast(WIDE) - low) / unit).cast(WIDE)).cast(WIDE).alias("high"), F.sum(low).cast(WIDE).alias("low"))
    m = _with_trunc_div(m, "total", "n", "mean_int")
    m = _with_trunc_div(m, "high", "n", "high_int")
    rest = (F.col("high") - F.col("high_int") * F.col("n").cast(WIDE)).cast(WIDE)
    m = _with_trunc_div(m.withColumn("rest", (rest * unit + F.col("low")).cast(WIDE)), "rest", "n", "low_int")
    m = m.withColumn("sq_int", (F.col("high_int") * unit + F.col("low_int")).cast(WIDE))
    return m.select(
        *keys,
        "n",
        "mean_int",
        (F.col("sq_int") - F.col("mean_int") * F.col("mean_int")).cast(WIDE).alias("variance_int"),
    )


def min_max(df: DataFrame, col: str = "x", by: str | Sequence[str] = ()) -> DataFrame:
    keys = _by(by)
    return df.groupBy(*keys).agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


# Each refinement pass fixes 16 more bits of the value, from the top: at most four passes
# pin a 64-bit integer exactly.
_RADIX_SHIFTS = (48, 32, 16, 0)


def _radix_shifts(lo: int | None, hi: int | None) -> tuple[int, ...]:
    if lo is None:
        return (0,)
    for i, shift in enumerate(reversed(_RADIX_SHIFTS)):
        if (hi >> shift) - (lo >> shift) < (1 << 16):
            return _RADIX_SHIFTS[len(_RADIX_SHIFTS) - 1 - i:]
    return _RADIX_SHIFTS


def exact_median(df: DataFrame, col: str = "x", by: str | Sequence[str] = ()) -> DataFrame:
    """Exact median of a 64-bit integer column per group, without sorting any group.

    Up to four passes each count rows per 16-bit digit of the value (high digits first)
    among rows whose higher digits match the digits chosen so far, and keep the digit whose
    cumulative count reaches each middle rank, ``(n+1) div 2`` and ``(n+2) div 2``. Each
    pass is a partial aggregation whose output has at most 65,536 rows per group and
    target, so a group holding a third of all rows is as cheap as any other; the chosen
    prefixes (two per group) are joined back with a size-checked broadcast. Output
    ``n, median``: the middle value, or the mean of the two middle values for an even
    count. Groups with no value are absent; with no ``by`` and no values, the row has
    ``n = 0`` and a null median.
    """
    keys = _by(by)
    grouped = bool(keys)
    if not grouped:
        keys = ["_g"]
        df = df.withColumn("_g", F.lit(0))
    vals = df.where(F.col(col).isNotNull()).select(*keys, F.col(col).cast("bigint").alias("_v"))
    counts = keep(vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    ))
    # The first pass starts at the lowest 16-bit step whose top digits span fewer than
    # 2^16 values over all groups; each later pass fixes 16 more bits down to the value.
    lo, hi = counts.agg(F.min("_lo"), F.max("_hi")).first()
    shifts = _radix_shifts(lo, hi)
    middle = F.array(
        F.struct(F.lit(0).alias("which"), F.expr("(n + 1) div 2").alias("rank")),
        F.struct(F.lit(1).alias("which"), F.expr("(n + 2) div 2").alias("rank")),
    )
    state = counts.select(*keys, F.explode(middle).alias("t")).select(
        *keys, "t.which", "t.rank", F.lit(None).cast("bigint").alias("prefix"),
        F.lit(0).cast("bigint").alias("below"),
    )
    prev_shift = None
    for shift in shifts:
        targets = broadcast_if_small(keep(state.select(*keys, "which", "rank", "below", "prefix")))
        if prev_shift is None:
            rows = vals.join(targets.drop("prefix"), keys)
        else:
            rows = vals.withColumn("prefix", F.shiftright("_v", prev_shift)).join(
                targets, [*keys, "prefix"]
            )
        hist = rows.groupBy(*keys, "which", "rank", "below", F.shiftright("_v", shift).alias("d")).agg(
            F.count(F.lit(1)).alias("c")
        )
        w = Window.partitionBy(*keys, "which").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("cum", F.col("below") + F.sum("c").over(w))
        hit = cum.where((F.col("cum") >= F.col("rank")) & (F.col("cum") - F.col("c") < F.col("rank")))
        state = hit.select(
            *keys, "which", "rank", F.col("d").alias("prefix"),
            (F.col("cum") - F.col("c")).alias("below"),
        )
        prev_shift = shift
    picked = state.groupBy(*keys).agg(
        F.max(F.when(F.col("which") == 0, F.col("prefix"))).alias("lo"),
        F.max(F.when(F.col("which") == 1, F.col("prefix"))).alias("hi"),
    )
    two = (F.col("lo").cast("decimal(21,1)") + F.col("hi").cast("decimal(21,1)")) / 2
    out = counts.join(picked, keys, "left").select(*keys, "n", two.cast("double").alias("median"))
    if grouped:
        return out
    # One row for the whole input, also when it is empty.
    total = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return total.join(out, "_g", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).alias("n"), "median"
    )


def approx_quantiles(df: DataFrame, col: str = "x", by: str | Sequence[str] = (),
                     probs: Sequence[float] = (0.25, 0.5, 0.75), rel_error: float = 0.001) -> DataFrame:
    """Approximate quantiles per group, each a value of the group within a rank error.

    Spark's ``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch per group, so
    it aggregates partially before the shuffle and never sorts a group. Its accuracy
    parameter ``1 / rel_error`` bounds the rank error by ``rel_error * n``.
    """
    keys = _by(by)
    accuracy = int(round(1.0 / rel_error))
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return out.select(*keys, "n", *[F.get("_q", i).alias(nm) for i, nm in enumerate(names)])
