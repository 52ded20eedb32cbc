"""Structured Streaming queries for the post feed.

Every query reads a replayable source with a declared schema, checkpoints its progress,
and writes each micro-batch idempotently (a folder per batch id, overwritten on retry,
or Spark's exactly-once file sink), so a stop and restart neither adds nor loses
output. The per-row steps are the batch operators of ``quarry.operators.posts``; the
gazetteer joins as a static table and the lexicon is a map literal, so only the
windowed counts keep state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import posts as P
from quarry.sinks.search_index import write_bulk_batch
from quarry.sources.posts import POST_LINE_SCHEMA, POST_SCHEMA, parse_post_lines

# The original feed was batched every four seconds.
DEFAULT_TRIGGER = {"processingTime": "4 seconds"}
DEFAULT_INDEX = "posts"

# The fields of an indexed document.
DOCUMENT = "timestamp string, coordinates string, tweet string, sentiment string"

# The state store that keeps its rows on disk, for states larger than an executor's memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Equal lines of a file that are written out at a time.
EQUAL_LINES = 10_000


def table_path(folder: str, name: str) -> str:
    """A stream path for table ``name``, stored as one file or as a folder of part files.

    A file stream lists folders; a pattern, here with one bracketed letter, lets it take a
    single file as well. Files that land in the folder later are read whatever their names.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Open landed files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def read_post_stream(spark: SparkSession, path: str, glob: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, POST_SCHEMA, "parquet", glob, max_files)


def read_post_line_stream(spark: SparkSession, path: str, glob: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, POST_LINE_SCHEMA, "parquet", glob, max_files)


def _start(df: DataFrame, checkpoint: str, trigger: dict, **kwargs) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    for k, v in kwargs.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    return writer.start()


def ingest_posts(posts: DataFrame, target: str, checkpoint: str,
                 trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Land raw posts as a typed Parquet table, one row per arriving row.

    Spark's file sink records each batch in a log under ``target`` and the checkpoint
    records the source offsets, so a restart neither repeats nor skips a batch.
    """
    landed = posts.select(
        "post_id", "created_at", "received_at", "text", F.col("user.location").alias("user_location")
    )
    return _start(landed, checkpoint, trigger, format="parquet", outputMode="append",
                  option=("path", target))


def export_to_index(posts: DataFrame, gazetteer: DataFrame, lexicon: Column | DataFrame, target: str,
                    checkpoint: str, terms: Iterable[str], index: str = DEFAULT_INDEX,
                    trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """The whole post stream: documents written as bulk index requests per micro-batch.

    The document id is the post id, so redelivered posts overwrite an identical
    document and a retried batch rewrites its own folder.
    """
    located = P.clean_text(P.geocode(P.track(posts, terms), gazetteer)).select("post_id", "created_at", "clean_text", "lat", "lon")

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = P.to_documents(P.label_sentiment(batch, lexicon), ts_col="created_at")
        write_bulk_batch(docs.select("post_id", "doc"), target, batch_id, index, doc="doc", id_col="post_id")

    return _start(located, checkpoint, trigger, foreachBatch=write)


def produce_lines(posts: DataFrame, gazetteer: DataFrame, landing: str, checkpoint: str,
                  terms: Iterable[str], trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Turn arriving posts into ``lat@lon#text`` lines for the line stream.

    Each tracked, placed posts row gives one line, repeated deliveries included. Each
    batch writes the lines as text under ``landing/lines`` and, with ``post_id`` and
    ``received_at``, as Parquet under ``landing/table``.
    """
    located = P.geocode(P.track(posts, terms), gazetteer)
    lines = P.to_lines(P.clean_text(located)).select("post_id", "received_at", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.select("value").write.mode("overwrite").text(f"{landing}/lines/batch={batch_id}")
            batch.write.mode("overwrite").parquet(f"{landing}/table/batch={batch_id}")
        finally:
            batch.unpersist()

    return _start(lines, checkpoint, trigger, foreachBatch=write)


def index_lines(lines: DataFrame, lexicon: Column | DataFrame, target: str, quarantine: str, checkpoint: str,
                index: str = DEFAULT_INDEX, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Parse located lines, label them and index one document per well-formed line.

    Malformed lines go to ``quarantine`` (a folder per batch) and the stream goes on.
    The document id is the line's ``seq``; ``timestamp`` is its arrival time.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed, malformed = parse_post_lines(batch)
            malformed.select("seq", "value").write.mode("overwrite").parquet(
                f"{quarantine}/batch={batch_id}"
            )
            labelled = P.label_sentiment(parsed, lexicon, text_col="text")
            docs = P.to_documents(labelled, ts_col="received_at", text_col="text")
            write_bulk_batch(docs, target, batch_id, index, doc="doc", id_col="seq")
        finally:
            batch.unpersist()

    return _start(lines, checkpoint, trigger, foreachBatch=write)


def land_lines(posts: DataFrame, gazetteer: DataFrame, landing: str, checkpoint: str,
               terms: Iterable[str], trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """The producer for a consumer that reads text alone: ``lat@lon#text`` lines under ``landing``.

    Spark's file sink logs which files each batch has committed, and a line stream over
    ``landing`` reads that log. So files of a batch that failed and ran again are never read
    twice, although their names change.
    """
    located = P.geocode(P.track(posts, terms), gazetteer)
    return _start(P.to_lines(P.clean_text(located)).select("value"), checkpoint, trigger,
                  format="text", outputMode="append", option=("path", landing))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """``file, value`` lines as ``line_id, value``, with an id that is the same at every reading.

    Lines carry no key, and their place in a file is not known to a stream. Equal lines of a
    file are interchangeable, though, so the file, the text and a running number among its
    equals name a line. Equal lines are counted and written out again, in short runs, so that
    no task has to number them all.
    """
    counts = lines.groupBy("file", "value").agg(F.count(F.lit(1)).alias("n"))
    runs = counts.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(EQUAL_LINES))))
    last = F.least(F.col("first") + EQUAL_LINES, F.col("n")) - 1
    numbered = runs.select("file", "value", F.explode(F.sequence("first", last)).alias("number"))
    return numbered.select(F.concat_ws("-", F.sha2(F.concat_ws("\n", "file", "value"), 256), "number").alias("line_id"), "value")


def index_feed_lines(lines: DataFrame, lexicon: Column | DataFrame, target: str, quarantine: str, checkpoint: str,
                     index: str = DEFAULT_INDEX, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """The consumer of a text feed: one indexed document for each well-formed line.

    ``lines`` is a stream of text files with their ``value`` alone. ``timestamp`` is the time
    at which the line was processed. Malformed lines go to ``quarantine`` and the stream goes
    on. A batch that runs again writes the same ids into the same folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = with_line_ids(batch).persist()
        try:
            parsed, malformed = parse_post_lines(batch)
            malformed.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            docs = P.to_documents(P.label_sentiment(parsed, lexicon, text_col="text"), ts_col=None, text_col="text")
            write_bulk_batch(docs, target, batch_id, index, doc="doc", id_col="line_id")
        finally:
            batch.unpersist()

    return _start(lines.select("value", F.col("_metadata.file_name").alias("file")), checkpoint, trigger, foreachBatch=write)


def sentiment_window_counts(posts: DataFrame, gazetteer: DataFrame, lexicon: Column, target: str,
                            checkpoint: str, terms: Iterable[str],
                            trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Count tracked, placed posts per hour of creation and label, with exact late handling.

    A post counts once (by ``post_id``) in the one-hour window of its ``created_at``,
    however late it arrives, so nothing is dropped by a watermark: the dedup state holds
    the ids seen so far and the window state one row per hour and label. Both live in
    the checkpointed state store, partitioned by key and kept on disk. Each batch writes the windows it
    changed to ``target/batch=<id>``; the latest row per window and label is the count.
    """
    located = P.geocode(P.track(posts, terms), gazetteer)
    labelled = P.label_sentiment(P.clean_text(located), lexicon)
    once = labelled.select("post_id", "created_at", "sentiment", "score").dropDuplicates(["post_id"])
    counts = once.groupBy(F.window("created_at", "1 hour"), "sentiment").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("score_sum")
    )
    shaped = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "sentiment", "posts", (F.col("score_sum") / F.col("posts")).alias("avg_score"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    conf = posts.sparkSession.conf
    before = conf.get(STATE_STORE)
    # A query takes its settings over when it starts; other queries keep the session's own.
    conf.set(STATE_STORE, DISK_STATE)
    try:
        return _start(shaped, checkpoint, trigger, outputMode="update", foreachBatch=write)
    finally:
        conf.set(STATE_STORE, before)


def latest_window_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count per window and label: the row from the latest batch that changed it."""
    rows = spark.read.parquet(target)
    latest = rows.groupBy("window_start", "sentiment").agg(
        F.max_by(F.struct("window_end", "posts", "avg_score"), "batch").alias("r")
    )
    return latest.select("window_start", "r.window_end", "sentiment", "r.posts", "r.avg_score")


def documents_table(spark: SparkSession, index_rows: DataFrame) -> DataFrame:
    """Expand index rows ``_id, doc`` into ``_id, timestamp, coordinates, tweet, sentiment``."""
    return index_rows.select("_id", F.from_json("doc", DOCUMENT).alias("d")).select("_id", "d.*")

