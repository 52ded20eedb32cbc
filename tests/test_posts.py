import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from quarry.plans import posts as plans

# The small test lexicon.
LEXICON = [("great", 2), ("love", 2), ("good", 1), ("bad", -1), ("awful", -2), ("hate", -2)]

# Made-up post lines with their expected score and label.
LINES = [
    (1, "32.5@-96.75#Great day, love it! Awful end.", 4, "very_positive"),
    (2, "0.5@1.5##launch good", 1, "positive"),
    (3, "1.5@2.5#Not good.", -1, "negative"),
    (4, "1.5@2.5#@bo awful, hate it", -4, "very_negative"),
    (5, "1.5@2.5#", 0, "neutral"),
]
MALFORMED = [(6, "second line of a post"), (7, "abc@2.5#good"), (8, "1.5#x"), (9, "1.5@#x"), (10, "1 @2#x")]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, weight int")


def line_df(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(s, ts, v) for s, v in rows], "seq bigint, received_at timestamp, value string")


def test_an_edited_redelivery_does_not_track_a_post(spark, scratch):
    # Made-up posts: the first adds the hashtag only in its second delivery.
    rows = [(1, "2026-03-01 10:00:00", "nothing"), (1, "2026-03-01 11:00:00", "now #cleanrivers"), (2, "2026-03-01 10:00:00", "#cleanrivers")]
    posts = spark.createDataFrame(rows, "post_id bigint, t string, text string").select(
        "post_id", F.to_timestamp("t").alias("created_at"), F.to_timestamp("t").alias("received_at"), "text",
        F.expr("named_struct('id', 1L, 'screen_name', 'x', 'location', 'y')").alias("user"))
    posts.write.parquet(f"{scratch}/posts.parquet")
    assert [r.post_id for r in plans.tracked_posts_job(spark, scratch).collect()] == [2]
