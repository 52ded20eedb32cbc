"""Join helpers that broadcast only inputs whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap action over a small side. Beyond the bound the side is left
    as it is, and Spark plans a shuffle join (with adaptive skew handling) instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Parts that a hot key's rows are dealt into when their partners are too many to broadcast.
SALTS = 64

# Fewest rows a key needs to count as hot; a key with fewer rows never overloads a task.
MIN_HOT_ROWS = 1_000


def heavy_keys(counts: DataFrame, key: str, count_col: str, hot_rows: int | None = None) -> list:
    """Keys whose count in ``counts`` (one row per key) reaches ``hot_rows``.

    By default a key is hot when it alone holds a quarter of an average shuffle
    partition's share of all counted rows (and at least ``MIN_HOT_ROWS``), so there are at
    most four times as many hot keys as shuffle partitions, a small list.
    """
    if hot_rows is None:
        parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        total = counts.agg(F.sum(count_col)).first()[0] or 0
        hot_rows = max(MIN_HOT_ROWS, total // (4 * max(parts, 1)))
    return [r[0] for r in counts.where(F.col(count_col) >= hot_rows).select(key).collect()]


def hot_keys(df: DataFrame, key: str, hot_rows: int | None = None) -> list:
    """Keys of ``df`` holding enough rows to overload a task (see ``heavy_keys``).

    Counting is a partial aggregation, so finding them costs one small row per task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        return heavy_keys(counts, key, "_n", hot_rows)
    finally:
        counts.unpersist()


def split_skewed_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                      hot: list | None = None,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with the hot keys of ``big`` kept out of the shuffle.

    Rows of ``big`` whose key is hot meet the matching rows of ``small`` in a broadcast
    hash join, so they stay spread over the tasks that read them instead of piling into
    one; every other row takes an ordinary shuffle join. The union is exactly the plain
    join (``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, ``big`` on the
    left). ``hot`` may be passed when it is already known (see ``hot_keys``). If the hot
    part of ``small`` is too large to broadcast, each hot key's rows of ``big`` are dealt
    into ``SALTS`` parts, and every part meets a copy of the matching small rows.
    """
    hot = hot_keys(big, key) if hot is None else hot
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    small_hot = small.where(is_hot)
    if small_hot.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        hot_part = big.where(is_hot).join(F.broadcast(small_hot), key, how)
    else:
        dealt = big.where(is_hot).withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
        copies = small_hot.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).cast("bigint"))
        hot_part = dealt.join(copies, [key, "_salt"], how).drop("_salt")
    cold_part = big.where(~is_hot).join(small, key, how)
    return hot_part.unionByName(cold_part)


# Rows of one key that are paired up together, each with all rows of the key.
PAIR_ROWS = 1_000


def pairs_within(rows: DataFrame, key: str, item: str, block: int = PAIR_ROWS, both_ways: bool = False,
                 tasks: int | None = None) -> DataFrame:
    """Every two rows of ``rows`` with the same ``key`` and different ``item``, the smaller item first.

    The columns other than ``key`` come twice, ending in ``_a`` and ``_b``. A key with many
    rows is cut into parts of about ``block`` rows, and each part meets a copy of all its
    rows, so the pairs of one key are made by many tasks. Pairs stream into what follows;
    aggregate them before anything that stores them. With ``both_ways``, every pair also
    comes with the larger item first. ``tasks`` is the number of tasks that make the pairs,
    for callers who know how many there are.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_parts")).where(F.col(key).isNotNull())
    sized = split_skewed_join(rows, sizes, key)
    others = [c for c in rows.columns if c != key]
    a = sized.select(key, F.pmod(F.xxhash64(item), F.col("_parts")).cast("int").alias("_part"), *(F.col(c).alias(f"{c}_a") for c in others))
    b = sized.select(key, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), *(F.col(c).alias(f"{c}_b") for c in others))
    if tasks:
        a, b = a.repartition(tasks, key, "_part"), b.repartition(tasks, key, "_part")
    first, second = F.col(f"{item}_a"), F.col(f"{item}_b")
    return a.join(b, [key, "_part"]).where(first != second if both_ways else first < second).drop("_part")
