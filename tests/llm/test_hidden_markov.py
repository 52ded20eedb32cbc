"""The hidden Markov language model against sums over all paths. All texts are made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import hidden_markov
from quarry.llm.hidden_markov import Model

DOCS = "doc_id bigint, text string, score string, symbols string"


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    chances = lambda *shape: (lambda a: a / a.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = Model(chances(3), chances(3), chances(3, 3), chances(3, 5).T)
    texts = [[1, 2, 3, 0], [4, 0], [0], [2, 2, 1, 4, 0]]
    offsets, symbols = np.append(0, np.cumsum([len(t) for t in texts])), np.concatenate(texts).astype(np.uint16)
    first, steps, emitted, logs = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)), []
    for text in texts:
        chance = {path: np.prod([(model.follow[path[i - 1], s] if i else model.first[s]) * model.emit[x, s]
                                 for i, (s, x) in enumerate(zip(path, text))]) for path in itertools.product(range(3), repeat=len(text))}
        total = sum(chance.values())
        logs.append(math.log10(total))
        for path, c in chance.items():
            first[path[0]] += c / total
            for i, (s, x) in enumerate(zip(path, text)):
                emitted[x, s] += c / total
                if i:
                    steps[path[i - 1], s] += c / total
    assert np.allclose(hidden_markov.log_likelihood(model, symbols, offsets), logs)
    (chunk,) = hidden_markov._chunks(offsets)
    for got, want in zip(hidden_markov.expected_counts(model, symbols, *chunk), (first, steps, emitted)):
        assert np.allclose(got, want, atol=1e-5)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    sentence = lambda: " ".join(rng.choice(w) + rng.choice(["", "", "", str(rng.randrange(50))]) for w in
                                [["The", "a", "é"], ["cat", "dog", "tree"], ["runs", "sleeps"]] * rng.randrange(1, 9))
    made = [sentence() for _ in range(300)]
    return [*made, *[made[0]] * 30, None, "", " \n", "never seen words", "a " * 3000]


@pytest.mark.parametrize("own_words,table_words", [(8191, 1 << 20), (8, 20), (3, 1)])
def test_scores_follow_from_counts_and_model(spark, texts, own_words, table_words):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[5], None, None), (5, texts[5], None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    learnt = docs.where("doc_id % 7 != 2")
    vocabulary = hidden_markov.count_words(learnt, own_words=own_words, table_words=table_words)
    count = Counter(w for i, t, *_ in rows if i is not None and i % 7 != 2 for w in tokens(t))
    assert (vocabulary.tokens, vocabulary.words) == (count.total(), len(count)) and len(vocabulary.word) <= table_words

    sequences = hidden_markov.encode(docs, vocabulary)
    model = hidden_markov.train(sequences.where("doc_id % 7 != 2"), vocabulary, states=4, passes=4)
    assert np.allclose(model.emit.sum(axis=0), 1) and np.allclose(model.follow.sum(axis=1), 1)
    got = hidden_markov.score(sequences, model, vocabulary)
    assert set(got.columns) >= {"doc_id", "text", "score", "base_score"}
    found = got.collect()
    assert len(found) == len(rows)
    base = {t: sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in tokens(t)) for _, t, *_ in rows}
    for r in found:
        known = [count[w] for w in tokens(r.text)]
        assert (r.n_tokens, r.n_known) == (len(known), sum(map(bool, known)))
        assert r.base_score == pytest.approx(base[r.text]) and r.score < 0
    if own_words > 8:
        held = [r for r in found if r.doc_id is not None and r.doc_id % 7 == 2]
        assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_chances_of_all_short_texts_add_up(spark):
    rows = [(i, t) for i, t in enumerate(["a b", "b a", "a", "", "c b a", "d"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    vocabulary = hidden_markov.count_words(docs, own_words=2)
    model = hidden_markov.train(hidden_markov.encode(docs, vocabulary), vocabulary, states=2, passes=3)
    # "?" stands for every word that was never seen.
    every = [(0, " ".join(w)) for n in range(5) for w in itertools.product("abcd?", repeat=n)]
    scored = hidden_markov.score(hidden_markov.encode(spark.createDataFrame(every, "doc_id bigint, text string"), vocabulary), model, vocabulary)
    by_length = Counter()
    for r in scored.collect():
        by_length[r.n_tokens] += 10 ** r.score
    total, going = 0.0, model.first * (1 - model.emit[0])
    for n in range(1, 6):
        total += by_length[n]
        assert total == pytest.approx(1 - going.sum())
        going = (going @ model.follow) * (1 - model.emit[0])


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], DOCS)
    vocabulary = hidden_markov.count_words(none)
    some = spark.createDataFrame([(1, "a b", None, None), (2, None, None, None)], DOCS)
    model = hidden_markov.train(hidden_markov.encode(none, vocabulary), vocabulary)
    got = hidden_markov.score(hidden_markov.encode(some, vocabulary), model, vocabulary).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert hidden_markov.score(hidden_markov.encode(none, vocabulary), model, vocabulary).collect() == []
