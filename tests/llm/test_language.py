"""Language identification with more languages than one table holds. All words are made up for the test."""

import random

from quarry.llm import language


def test_every_language_is_learnt(spark):
    rng = random.Random(11)
    rows = []
    for lang in range(230):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(8)]
        rows += [(lang * 10 + i, " ".join(rng.choices(words, k=30)), f"l{lang:03}", "own") for i in range(3)]
    rows += [(9_000, None, None, "own"), (9_001, "12!", "l001", "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, cost string")
    samples = language.learn_languages(docs.where("doc_id % 10 < 2"))
    assert [len(part) for part in samples] == [200, 30]
    found = language.with_language(docs, samples).collect()
    assert len(found) == len(rows) and {r.cost for r in found} == {"own"}
    assert all(r.language == (r.lang if r.doc_id < 9_000 else "und") and 0 <= r.language_score <= 1 for r in found)
