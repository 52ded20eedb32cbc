"""A trained five-class sentiment model for the first sentence of each post.

The model learns from labels that people gave. A sparse linear regression over hashed words
gives every sentence a mood from very negative to very positive; a word after a negator
counts as a word of its own. A logistic regression then turns the mood into one of the five
labels. Both are Spark ML stages, so training and scoring run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.sentiment import LABELS, NEGATORS
from quarry.functions.text import first_sentence

NUM_FEATURES = 1 << 14

_NEGATORS = ", ".join(f"'{w}'" for w in NEGATORS)
_WORDS = f"""SELECT *, transform(tokens, (x, i) ->
    CASE WHEN get(tokens, i - 1) IN ({_NEGATORS}) THEN concat('not_', x) ELSE x END) AS words FROM __THIS__"""


def with_sentence(posts: DataFrame, text_col: str = "clean_text") -> DataFrame:
    return posts.withColumn("sentence", first_sentence(F.col(text_col)))


def with_labels(sentences: DataFrame, labels: DataFrame) -> DataFrame:
    """``sentence, label`` of the posts in ``labels (post_id, sentiment)``, from 0, very negative, to 4.

    Labels that are none of the five, and those of unknown posts, are left out.
    """
    index = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("sentiment")) - 1
    known = labels.select("post_id", index.cast("double").alias("label")).where("label >= 0")
    return sentences.join(known, "post_id").select("sentence", "label")


def sentiment_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="tokens", pattern="[a-z']+", gaps=False, toLowercase=True),
        SQLTransformer(statement=_WORDS),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES),
        LinearRegression(featuresCol="counts", labelCol="label", predictionCol="mood", regParam=0.01, elasticNetParam=1.0, maxIter=40),
        SQLTransformer(statement="SELECT *, (mood - 2) * (mood - 2) AS strength FROM __THIS__"),
        VectorAssembler(inputCols=["mood", "strength"], outputCol="features"),
        LogisticRegression(family="multinomial", labelCol="label", featuresCol="features", maxIter=60),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit to ``sentence, label`` rows; every label needs a row, or it is never given."""
    return sentiment_pipeline().fit(labelled.select("sentence", "label"))


def apply_model(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``sentiment`` (the model's class) and ``confidence`` (its probability)."""
    scored = model.transform(posts)
    names = F.array(*[F.lit(x) for x in LABELS])
    cls = F.col("prediction").cast("int")
    return scored.withColumn("sentiment", F.get(names, cls)).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))
    )

