"""Importance resampling against a plain version of itself. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id bigint, text string, weight string, rank string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text, most):
    words = WORD.findall(lower(text))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def bucket(feature, buckets):
    return zlib.crc32(feature.encode()) % buckets


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = ["tree", "Über", "ran", "of", "x9", "the", "日本語", "b", "Last", "w" * 300]
    made = [" ,".join(rng.choice(vocabulary) + rng.choice(["", "a", "7"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    return made + [made[0]] * 20 + [None, "", " ,.", "A", "long " * 40_000, "é" * 5000]


def test_checksums_of_spans_of_any_length():
    rng = random.Random(1)
    spans = [rng.randbytes(n) for n in [1, 2, 127, 128, 129, 255, 256, 257, 1000, 3, 5000, 1]]
    end = np.cumsum([len(s) for s in spans])
    data = np.frombuffer(b"".join(spans), np.uint8)
    assert importance.crc32_spans(data, end - [len(s) for s in spans], end).tolist() == [zlib.crc32(s) for s in spans]


@pytest.mark.parametrize("most,buckets,percent,least", [(1, 10_000, 10, 20), (3, 97, 50, 0)])
def test_draw_equals_plain_version(spark, texts, most, buckets, percent, least):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[1], None, None), (5, texts[5], None, None)]
    target = ["the tree of 日本語", "ran", None]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    gains = importance.bucket_gains(importance.bucket_counts(docs, most_words=most, buckets=buckets),
                                    importance.bucket_counts(wanted, most_words=most, buckets=buckets))
    got = importance.draw(importance.with_weights(docs, gains, most_words=most), percent, least, seed=7).collect()

    s = Counter(bucket(f, buckets) for r in rows for f in features(r[1], most)[1])
    t = Counter(bucket(f, buckets) for x in target for f in features(x, most)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    plain = []
    for i, text, *_ in rows:
        words, found = features(text, most)
        weight = sum(gain(bucket(f, buckets)) for f in found)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        plain.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    chosen = sorted((r for r in plain if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    rank = {}
    for place, r in enumerate(chosen[:percent * len(chosen) // 100], 1):
        rank.setdefault(r, []).append(place)
    want = [(*r, rank[r].pop(0) if rank.get(r) else None) for r in plain]
    key = lambda r: [(x is not None, x) for x in r]
    assert sorted(((r.doc_id, r.n_words, r.n_features, r.weight, r.score, r.rank) for r in got), key=key) == sorted(want, key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    gains = importance.bucket_gains(importance.bucket_counts(none), importance.bucket_counts(none))
    assert not gains.any()
    assert importance.draw(importance.with_weights(none, gains), 10).collect() == []
