"""Session-level helpers: where jobs keep intermediate tables and how they load inputs."""

from __future__ import annotations

import functools
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs write intermediate and result tables below it, so every executor can read them
    back after a failure. A machine-local temporary folder would not survive that, so
    one is only made for a local-mode session that names no folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared folder to name; its own disk is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared scratch root, unique to this run."""
    return f"{scratch_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    This cuts the lineage at a durable point: later stages, retries and repeated actions
    read the stored table instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_SCOPES: list[list[DataFrame]] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` for reuse, released when the enclosing ``cache_scope`` ends.

    Outside any scope the DataFrame stays persisted until the caller unpersists it.
    """
    df = df.persist()
    if _SCOPES:
        _SCOPES[-1].append(df)
    return df


@contextmanager
def cache_scope():
    """Release every DataFrame kept inside the block when it ends.

    Jobs write their result before leaving the block, so nothing they return depends on
    the released caches, and a long-lived session does not accumulate cached tables.
    """
    _SCOPES.append([])
    try:
        yield
    finally:
        for df in _SCOPES.pop():
            df.unpersist()


def releases_caches(job):
    """Run ``job`` inside a ``cache_scope``; the job returns a written, read-back table."""

    @functools.wraps(job)
    def run(*args, **kwargs):
        with cache_scope():
            return job(*args, **kwargs)

    return run
