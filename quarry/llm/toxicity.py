"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are hashed: words, word stems (their first bytes, so inflected forms share a
weight), pairs of adjacent words and pairs with one word between them. A feature counts once
however often a text has it. Per-coordinate learning rates suit rare words, and the L1 term
leaves a few thousand weights, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import LETTER_OR_DIGIT, mix, split_words, with_text_results

BITS = 20
STEM_BYTES = 5
# Labelled documents that a model learns from at most.
MAX_TRAINING_ROWS = 12_000

ALPHA, BETA, L1, L2 = 0.3, 1.0, 2.0, 1.0
# A model takes this many steps, in 2 to 10 passes over its rows.
STEPS = 24_000

_PAIR = np.uint64(0x9FB21C651E98DF25)


def _features(texts) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashed features of all words and word pairs, repeats included."""
    words = split_words(texts, LETTER_OR_DIGIT, lower=True, stem_bytes=STEM_BYTES)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    h = words.hash
    owners, found = [owner, owner], [h, mix(words.stem ^ np.uint64(5))]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][together])
        found.append(mix(h[:-gap] * _PAIR + h[gap:] + np.uint64(77 * gap))[together])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def _feature_lists():
    def compute(texts):
        owner, feature = _features(texts)
        pairs = np.unique(owner << BITS | feature)
        ends = np.searchsorted(pairs, np.arange(len(texts) + 1) << BITS)
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                         pa.array((pairs & (1 << BITS) - 1).astype(np.int32)))]
    return compute


def ftrl(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias from passes over ``rows``, the distinct features of each row."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0

    def weights(z, n):
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    order = np.random.default_rng(1)
    for _ in range(min(10, max(2, STEPS // len(rows)))):
        for i in order.permutation(len(rows)):
            f = rows[i]
            zf, nf = z[f], n[f]
            w, bias = weights(zf, nf), -bias_z * ALPHA / (BETA + np.sqrt(bias_n))
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
            z[f] = zf + g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / ALPHA * w
            n[f] = nf + g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / ALPHA * bias
            bias_n += g * g
    return weights(z, n), -bias_z * ALPHA / (BETA + np.sqrt(bias_n))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        labels += batch.column(1).to_pylist()
        rows += [r.values.to_numpy() for r in batch.column(2)]
    if rows:
        w, bias = ftrl(rows, np.array(labels))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int64()), pa.array([bias, *w[at]])], names=["feature", "weight"])


def train_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit on the labelled documents; with more than ``max_rows``, on those with the smallest key hashes.

    Returns features and weights, the bias as feature -1, or None without labelled rows.
    Null labels and keys take no part; a key labelled twice counts as its highest label.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()) \
        .groupBy(F.col(key).alias("_key")).agg(F.max(F.col(label).cast("double")).alias("_label")) \
        .orderBy(F.xxhash64("_key"), "_key").limit(max_rows)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    features = with_text_results(rows, "_text", "features array<int>", _feature_lists, keep=["_key", "_label"])
    model = features.repartition(1).sortWithinPartitions("_key", F.xxhash64("features")) \
        .mapInArrow(_train, "feature long, weight double").toPandas()
    return (model["feature"].to_numpy(), model["weight"].to_numpy()) if len(model) else None


def _score(shared):
    def prepare():
        at, values = shared.value
        weights = np.zeros(1 << BITS)
        weights[at[1:]] = values[1:]
        used = weights != 0

        def compute(texts):
            owner, feature = _features(texts)
            counts = used[feature]
            pairs = np.unique(owner[counts] << BITS | feature[counts])
            sums = np.bincount(pairs >> BITS, weights[pairs & (1 << BITS) - 1], len(texts)) + values[0]
            return [pa.array(1 / (1 + np.exp(-np.clip(sums, -700, 700))))]
        return compute
    return prepare


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of a text without known words. Without a model every
    score is 0. ``keep`` names the columns to pass on (all by default); an input column
    named ``toxicity`` is replaced.
    """
    if model is None:
        return docs.select(*(F.col(f"`{c}`") for c in keep or docs.columns if c != "toxicity"), F.lit(0.0).alias("toxicity"))
    return with_text_results(docs, text, "toxicity double", _score(docs.sparkSession.sparkContext.broadcast(model)), keep)
