"""Phrase mining against a plain version of itself. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import collocations

DOCS = "text string, lang string, words string, n string"


def plain(rows, most_words, least, most, percent):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, most_words + 1):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if a >= least and " " in p}
        scored = []
        for p, a in kept.items():
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= percent * a for q, b in kept.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, p.encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["New", "York", "Ünder", "of", "the", "a", "é", "x-1", "日本"]
    phrases = ["new york city hall", "the state of", "of the", "a a a a a"]
    marks = [" ", " ", "\t ", ". ", "\n", ", "]
    text = lambda: "".join((rng.choice(phrases) if rng.random() < 0.3 else rng.choice(vocabulary)) + rng.choice(marks)
                           for _ in range(rng.randrange(80)))
    made = [(text(), rng.choice(["en", "en", "de", None, "und"]), "clash", None) for _ in range(120)]
    return made + [made[3]] * 40 + [(None, "en", None, None), ("", None, None, None), ("alone", "rare", None, None), (" ?", "en", None, None)]


@pytest.mark.parametrize("shards,least,most,percent", [(4, 12, 2000, 80), (1, 5, 7, 50), (3, 40, 2000, 101)])
def test_phrases_equal_plain_version(spark, rows, shards, least, most, percent):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    counts = collocations.count_phrases(docs, least=least, shards=shards)
    got = sorted(tuple(r) for r in collocations.collocations(counts, most, percent).collect())
    want = plain(rows, 4, least, most, percent)
    assert got == want and (most > 7 or len(want) > 7)


def test_large_counts_and_empty_tables(spark):
    many = 6 * 10**12
    rows = [("en", "", 0, 10**14), ("en", "a", 1, many + 1), ("en", "b", 1, many + 2), ("en", "a b", 2, many)]
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long"), 10).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", many, many + 1, many + 2, 10**14, 2_000_000 * many // (2 * many + 3))]
    assert collocations.collocations(collocations.count_phrases(spark.createDataFrame([], DOCS)), 10).collect() == []
