"""Sharding through virtual slots and a versioned map from slots to shards.

Records hash into a fixed number of slots, and a small table says which shard has which
slot. When sizes change or shards are added, a new version of the table moves as few slots
as even sizes need, and only their records move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import new_output_dir

SLOTS = 8192

# Rows of a stored file that are numbered together.
PART_ROWS = 100_000


def rebalance(shards: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Move slots between ``count`` shards until no single move makes sizes more even.

    ``shards`` and ``sizes`` are indexed by slot. Slots of shards that no longer exist move
    too. Each step takes the slot whose size is nearest to half the gap between the largest
    and the smallest shard, from the one to the other.
    """
    shards = shards.copy()
    load = np.bincount(shards[shards < count], sizes[shards < count], count)
    for slot in sorted(np.flatnonzero(shards >= count), key=lambda s: -sizes[s]):
        shards[slot] = load.argmin()
        load[shards[slot]] += sizes[slot]
    while True:
        high, low = load.argmax(), load.argmin()
        gap = load[high] - load[low]
        slots = np.flatnonzero((shards == high) & (sizes > 0) & (sizes < gap))
        if not len(slots):
            return shards
        slot = slots[np.abs(sizes[slots] - gap / 2).argmin()]
        shards[slot] = low
        load[high] -= sizes[slot]
        load[low] += sizes[slot]


def save_map(spark: SparkSession, shards: np.ndarray, folder: str, version: int) -> None:
    """Store a slot map as ``<folder>/version=<n>``; earlier versions stay as they are."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(shards)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, np.ndarray]:
    """A stored version of the slot map, the latest by default, with its number."""
    maps = spark.read.parquet(folder)
    version = maps.agg(F.max("version")).first()[0] if version is None else version
    rows = maps.where(F.col("version") == version).orderBy("slot").collect()
    return version, np.array([r.shard for r in rows])


def shard_records(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  folder: str | None = None, store_text: bool = True,
                  order: tuple[Column, Column] | None = None) -> DataFrame:
    """``records`` with ``size``, ``virtual_slot``, ``shard`` and ``place``, sizes near equal.

    ``size`` is the text's UTF-8 bytes plus 1 for its line end; null has no bytes. Records
    hash by key and text into ``SLOTS`` slots. ``place`` numbers a shard's records from 0
    without gaps. With ``folder``, the latest slot map there is rebalanced and stored as
    the next version; otherwise a first map is made in the scratch folder. Rows that are
    equal in key and text share a slot, and null keys are keys like others. Columns of
    ``records`` with the names of results are replaced. Without ``store_text`` the text is
    left out, and only the other columns move between tasks.

    ``place`` follows slots and keys, or ``order``: a part and a row in that part, neither
    null. What a shard has of one part is numbered in one task. See ``stored_order``.
    """
    spark = records.sparkSession
    results = ("size", "virtual_slot", "shard", "place")
    kept = [F.col(f"`{c}`") for c in records.columns if c not in results and (store_text or c != text)]
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1
    slotted = records.select(*kept, size.alias("size"),
                             F.xxhash64(text).alias("_text"),
                             F.pmod(F.xxhash64(key, text), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
                             *(c.alias(name) for c, name in zip(order or (), ("_part", "_row"))))
    totals = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    sizes, counts = np.zeros(SLOTS), np.zeros(SLOTS, np.int64)
    for r in totals:  # one row per slot
        sizes[r.virtual_slot], counts[r.virtual_slot] = r.bytes, r.n

    version, before = (-1, np.arange(SLOTS) % shards)
    if folder and _has_map(spark, folder):
        version, before = load_map(spark, folder)
    after = rebalance(before, sizes, shards)
    save_map(spark, after, folder or new_output_dir(spark, "slot-map"), version + 1)

    first = np.zeros(SLOTS, np.int64)
    for shard in range(shards):
        own = np.flatnonzero(after == shard)
        first[own] = np.cumsum(counts[own]) - counts[own]
    places = spark.createDataFrame([(s, int(after[s]), int(first[s])) for s in range(SLOTS)],
                                   "virtual_slot int, shard int, first long")
    if order:
        own = slotted.join(F.broadcast(places.drop("first")), "virtual_slot")
        earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = own.groupBy("shard", "_part").agg(F.count("*").alias("n")) \
            .select("shard", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
        return own.withColumn("place", F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1) \
            .join(parts, ["shard", "_part"]) \
            .select(*kept, "size", "virtual_slot", "shard", (F.col("place") + F.col("first")).alias("place"))
    within = Window.partitionBy("virtual_slot").orderBy(key, "_text")
    return slotted.withColumn("place", F.row_number().over(within) - 1) \
        .join(F.broadcast(places), "virtual_slot") \
        .select(*kept, "size", "virtual_slot", "shard", (F.col("place") + F.col("first")).alias("place"))


def stored_order() -> tuple[Column, Column]:
    """The order in which a table read from Parquet files was written, for ``shard_records``.

    Files count up in their names, where a longer number is a larger one.
    """
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    return F.struct(F.length(name), name, F.floor(row / PART_ROWS)), row


def _has_map(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
