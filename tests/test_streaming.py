import pytest
from pyspark.sql import functions as F
from quarry.plans import posts as batch
from quarry.session import read_table
from quarry.streaming import pipeline as S

import time

PACED = {"processingTime": "3 seconds"}
REST = {"availableNow": True}


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    """The small posts table landed as three files, to be read one per micro-batch."""
    folder = str(tmp_path_factory.mktemp("landing"))
    posts = read_table(spark, f"{data_dir}/sf0.001", "posts")
    posts.repartition(3).write.parquet(f"{folder}/posts")
    return folder


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def stop_after_first_batch(query, timeout=120):
    """Let a paced query finish one batch that read input, then stop it, as an outage would."""
    deadline = time.time() + timeout
    while time.time() < deadline:
        if any(p["numInputRows"] > 0 for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.stop()


def test_ingest_lands_every_row_once(spark, data_dir, landed, scratch):
    def start(trigger):
        posts = S.read_post_stream(spark, f"{landed}/posts", max_files=1)
        return S.ingest_posts(posts, f"{scratch}/landed", f"{scratch}/ckpt", trigger)

    stop_after_first_batch(start(PACED))
    run(start(REST))
    run(start(REST))
    got = spark.read.parquet(f"{scratch}/landed")
    src = read_table(spark, f"{data_dir}/sf0.001", "posts").select(
        "post_id", "created_at", "received_at", "text", F.col("user.location").alias("user_location")
    )
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
