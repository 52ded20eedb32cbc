"""Batch post jobs over the stored ``posts``, ``post_lines``, ``gazetteer`` and ``lexicon``.

These are the batch forms of the stream steps in ``quarry.streaming``; both use the
same operators, so a replay of the landed feed gives what the stream indexed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sentiment import LABELS, lexicon_map
from quarry.operators import posts as P
from quarry.session import materialize, new_output_dir, read_table, releases_caches
from quarry.sources.posts import first_deliveries, parse_post_lines

DEFAULT_TERMS = ("#cleanrivers",)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_output_dir(spark, name)


def first_posts(spark: SparkSession, folder: str, *columns: str, terms=None) -> DataFrame:
    """First deliveries with the named columns, read and shuffled alone.

    With ``terms``, only posts whose first delivery mentions one.
    """
    posts = first_deliveries(read_table(spark, folder, "posts").select("post_id", "received_at", *columns))
    return posts if terms is None else P.track(posts, terms)


def tracked_posts_job(spark: SparkSession, folder: str, terms=DEFAULT_TERMS) -> DataFrame:
    tracked = first_posts(spark, folder, "created_at", "user", "text", terms=terms)
    return tracked.select("post_id", "created_at", F.col("user.id").alias("author_id"), "text")


def daily_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.daily_hashtags(first_posts(spark, folder, "created_at", "user", "text"))


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_text(first_posts(spark, folder, "text")).select("post_id", "clean_text")


def geocoded_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    located = P.geocode(first_posts(spark, folder, "user"), read_table(spark, folder, "gazetteer"))
    return located.select("post_id", F.col("user.location").alias("location"), "place", "lat", "lon")


def sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    lex = lexicon_map(read_table(spark, folder, "lexicon"))
    labelled = P.label_sentiment(P.clean_text(first_posts(spark, folder, "text")), lex)
    return labelled.select("post_id", "score", "sentiment")


def labelled_documents(spark: SparkSession, folder: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Tracked, located, cleaned and labelled first deliveries, shaped as documents."""
    lex = lexicon_map(read_table(spark, folder, "lexicon"))
    tracked = first_posts(spark, folder, "created_at", "user", "text", terms=terms)
    located = P.geocode(tracked, read_table(spark, folder, "gazetteer"))
    labelled = P.label_sentiment(P.clean_text(located), lex)
    return P.to_documents(labelled)


def documents_job(spark: SparkSession, folder: str, terms=DEFAULT_TERMS) -> DataFrame:
    docs = labelled_documents(spark, folder, terms)
    return docs.select("post_id", "timestamp", "coordinates", "tweet", "sentiment", "doc")


def place_counts_job(spark: SparkSession, folder: str, terms=DEFAULT_TERMS) -> DataFrame:
    return P.place_sentiment_counts(labelled_documents(spark, folder, terms))


def post_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed located posts from ``lat@lon#text`` lines; malformed lines go to quarantine."""
    out = _out(spark, out, "post_lines")
    parsed, malformed = parse_post_lines(read_table(spark, folder, "post_lines"))
    malformed.select("seq", "value").write.mode("overwrite").parquet(f"{out}/malformed")
    return materialize(parsed.select("seq", "received_at", "lat", "lon", "text"), f"{out}/parsed")


@releases_caches
def sentiment_model_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A sentiment for every post, from a model trained on people's labels of first sentences.

    Only labels with ``split`` ``train`` are learnt from. Without any, every post is neutral.
    """
    from quarry.operators import sentiment_model as M

    out = _out(spark, out, "sentiment_model")
    posts = first_deliveries(read_table(spark, folder, "posts").select("post_id", "received_at", "text"))
    sentences = materialize(M.with_sentence(P.clean_text(posts)).select("post_id", "sentence"), f"{out}/sentences")
    chosen = read_table(spark, folder, "post_labels").where("split = 'train'")
    labelled = materialize(M.with_labels(sentences, chosen), f"{out}/labelled")
    if labelled.select("label").distinct().count() < 2:
        only = labelled.agg(F.coalesce(F.max("label"), F.lit(2.0))).first()[0]
        return materialize(sentences.select("post_id", F.lit(LABELS[int(only)]).alias("sentiment")), f"{out}/labels")
    model = M.train(labelled)
    model.write().overwrite().save(f"{out}/model")
    return materialize(M.apply_model(model, sentences).select("post_id", "sentiment"), f"{out}/labels")
