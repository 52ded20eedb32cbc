"""Search-index output as bulk request files, one folder per micro-batch.

Each document becomes two NDJSON lines, an ``index`` action naming the index and the
document id and then the document itself. Indexing the same id again replaces the
document, so a retried batch rewrites identical documents instead of duplicating them.
A batch folder is overwritten when its batch is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, index: str, doc: str = "doc", id_col: str | None = None) -> DataFrame:
    """Bulk request lines for ``docs``: ``value`` holds action and document lines."""
    meta: Column
    if id_col is None:
        meta = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    else:
        meta = F.to_json(
            F.struct(
                F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id")).alias(
                    "index"
                )
            )
        )
    return docs.select(F.concat_ws("\n", meta, F.col(doc)).alias("value"))


def write_bulk_batch(docs: DataFrame, target: str, batch_id: int, index: str,
                     doc: str = "doc", id_col: str | None = None) -> None:
    """Write one micro-batch of documents under ``target``.

    ``target/bulk/batch=<id>`` holds the bulk request files a loader posts to the index;
    ``target/docs/batch=<id>`` keeps the same documents as Parquet, the record of what the
    index was sent. Both folders are overwritten when the batch is retried.
    """
    docs = docs.persist()
    try:
        bulk_lines(docs, index, doc, id_col).write.mode("overwrite").text(
            f"{target}/bulk/batch={batch_id}"
        )
        key = F.col(id_col).alias("_id") if id_col else F.lit(None).cast("bigint").alias("_id")
        docs.select(key, F.col(doc).alias("doc")).write.mode("overwrite").parquet(
            f"{target}/docs/batch={batch_id}"
        )
    finally:
        docs.unpersist()


def read_index(spark, target: str) -> DataFrame:
    """The documents the index holds after applying every batch: the last one per ``_id``.

    Batches apply in batch order. Within a batch all documents for one id are identical
    by construction, so taking the latest batch's copy is exact.
    """
    rows = spark.read.parquet(f"{target}/docs")
    return rows.groupBy("_id").agg(F.max_by("doc", "batch").alias("doc"))


def write_index(docs: DataFrame, target: str, index: str, doc: str = "doc", id_col: str | None = None,
                connector: dict | None = None, batch_id: int = 0) -> None:
    """Index a batch DataFrame of documents.

    Always writes bulk files under ``target`` (see ``write_bulk_batch``). When
    ``connector`` holds options for the public search-cluster connector (for example
    ``{"es.nodes": "host:9200"}``), the documents also go straight to the cluster through
    ``format("es")``, with the document id mapped from ``id_col`` so a retry overwrites
    instead of duplicating. The connector must be on the classpath for that path.
    """
    write_bulk_batch(docs, target, batch_id, index, doc, id_col)
    if connector:
        # With JSON input the connector takes one JSON string per row; the id travels inside it.
        keyed = docs.select(
            F.col(doc) if id_col is None else F.expr(
                f"concat('{{\"{id_col}\":', cast({id_col} as string), ',', substring({doc}, 2))"
            )
        )
        writer = keyed.write.format("es").options(**connector).option("es.input.json", "true")
        if id_col:
            writer = writer.option("es.mapping.id", id_col).option("es.mapping.exclude", id_col)
        writer.mode("append").save(index)
