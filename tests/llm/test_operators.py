"""The operators against plain versions of themselves, on small tables with odd rows.

All texts, pages and vectors here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (decontamination, fm_index, jobs, language, mixing, neardup, sharding, substrings, toxicity, url_filter,
                        vector_search, warc)

DOCS = "doc_id bigint, text string, source string, text_hash string, n_words string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def _key(row):
    return [(x is not None, x) for x in row]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    vocabulary = ["tree", "Über", "ran", "of", "x9", "the", "so-so", "éa", "b", "Last"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "a", "b"]) for _ in range(n))
    passage = text(40)
    rows = [text(rng.randrange(1, 120)) for _ in range(40)]
    rows += [f"{text(9)} {passage}\n{text(5)}" for _ in range(8)] + [rows[3]] * 5
    for base in rows[4:8]:
        words = base.split()
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
    rows += [None, "", " \n", "one", "one two", "of " * 3000]
    rng.shuffle(rows)
    table = [(i, t, rng.choice(["a", "b", None]), "clash", "clash") for i, t in enumerate(rows)]
    return [*table, table[0], (None, "no key at all", "a", "clash", "clash")]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(3)


def test_near_duplicates_equal_all_pairs(docs, corpus):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {}
    for i, text, *_ in corpus:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[j:j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a, b in itertools.combinations(group, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = neardup.near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == len(corpus)
    for r in got:
        assert r.n_shingles == len(sets[r.doc_id])
        assert (r.component_id, r.kept) == ((group[r.doc_id], group[r.doc_id] == r.doc_id) if r.doc_id is not None else (None, True))


def test_pairs_are_found_at_lower_similarities(spark):
    rng = random.Random(6)
    rows = []
    for i in range(0, 100, 2):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:156] + [f"x{i}y{j}" for j in range(44)]))]  # 155 of 243 pairs of words
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=2, percent=60)
    assert got.where("not kept").count() > 25  # bands alone find two thirds


def test_near_copies_under_one_key_leave_one_row(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (1, " ".join([*words, "again"])), (2, " ".join(["so", *words])), (1, "another text"), (3, None), (3, "")]
    left = neardup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, len((r.text or "").split()) >= 100) for r in left) == [(1, False), (1, True), (3, False), (3, False)]


def test_repeated_passages_equal_window_lookup(docs, corpus):
    words = [(i, WORD.findall(t or "")) for i, t, *_ in corpus]
    first = {}
    for i, w in words:
        for j in range(len(w) - 12):
            if i is not None:
                first[tuple(w[j:j + 13])] = min(i, first.get(tuple(w[j:j + 13]), i))
    want = []
    for i, w in words:
        gone = {k for j in range(len(w) - 12) if i is not None and first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(w[2] for w in want) > 200
    assert sorted(map(tuple, substrings.remove_repeats(docs).collect()), key=_key) == sorted(want, key=_key)


def test_a_common_footer_fills_no_task(spark, docs, corpus, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_WORDS", 2000)
    index = substrings._repeated_spans

    def limited(*args):
        run = index(*args)

        def checked(table):
            words = sum(map(len, table["words"].to_pylist())) // 4
            assert words < 6000, f"{words} words in one task"
            return run(table)
        return checked

    monkeypatch.setattr(substrings, "_repeated_spans", limited)
    footer = " ".join(f"f{i}" for i in range(20))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20)) + " " + footer + f" end{i} of{i} page{i}") for i in range(1500)]
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: 20 * (i > 0) for i in range(1500)}
    monkeypatch.setattr(substrings, "_repeated_spans", index)
    monkeypatch.setattr(substrings, "SHARD_WORDS", 100)  # nearly every repeated anchor is a common one
    test_repeated_passages_equal_window_lookup(docs, corpus)


@pytest.mark.parametrize("most", [60, 500_000])
def test_benchmark_passages_equal_window_lookup(spark, docs, corpus, most):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, corpus[5][1]), (2, corpus[9][1]), (10, "TWO"), (3, None), (4, "!?"), (5, "never seen words"), (1, corpus[5][1])]
    windows = {}
    for item, text in items:
        w = split(text)
        for j in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[j:j + 10]), set()).add(str(item))
    want = []
    for i, text, *_ in corpus:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if own := windows.get(tuple(w[j:j + n])):
                    found |= own
                    hit |= set(range(j, j + n))
        want.append((i, len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_benchmark_passages(docs, benchmark, max_table_words=most).collect()
    assert any(w[2] for w in want)
    assert sorted(((r.doc_id, r.n_words, sum(s.end - s.first for s in r.hit_spans), r.hit_items) for r in got), key=_key) == \
        sorted(want, key=_key)


def test_fm_index_finds_every_occurrence():
    text = np.random.default_rng(1).integers(0, 5, 800)
    text = np.concatenate([text, text[100:200], [0]])
    index = fm_index.FmIndex(text)
    at = np.array([i for i in range(len(text) - 13) if 0 not in text[i:i + 13]])
    for i, low, high in zip(at, *index.ranges(at, 13)):
        same = {j for j in range(len(text) - 12) if (text[j:j + 13] == text[i:i + 13]).all()}
        assert len(same) == high - low == 1 or set(index.suffixes[low:high]) == same


def test_top_k_equals_full_scores(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [int(x) for x in rng.integers(-3, 4, 6)] for i in range(150)}
    rows = [*vectors.items(), (150, None), (151, []), (152, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (7, vectors[7]), (200, [2**30] * 5)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), F.col("vec_id") % 10 == 0, 5).collect()
    want = set()
    for q in range(0, 150, 10):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want


def test_mix_meets_targets_and_repeats(spark, docs):
    weights = spark.createDataFrame([("a", 5.0, 5.0), ("b", 0.0, 2.0), (None, 1.0, 1.0)], "source string, weight_start double, weight_end double")
    plan = mixing.curriculum(docs, weights, share=1.2).persist()
    by_source = plan.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert sum(r.taken for r in by_source) == pytest.approx(1.2 * sum(r["size"] for r in by_source), abs=3)
    for r in by_source:
        assert abs(r.taken - r.target) <= 1 and r.target <= 2 * r["size"]
    assert plan.count() == docs.count() and plan.where("taken > 2 * size").count() == 0
    order = [r.position for r in mixing.in_training_order(plan).collect()]
    assert order == sorted(order) and 0 <= order[0] <= order[-1] <= 1


def test_mix_takes_every_document_once_or_twice(spark, docs, corpus):
    got, there = (Counter(map(tuple, rows)) for rows in (corpus_pipeline.mix_sources(spark, docs, "").collect(), corpus))
    assert got.keys() == there.keys()
    assert all(there[row] <= n <= 2 * there[row] for row, n in got.items())
    assert got.total() > there.total()


def test_shards_keep_the_order_of_a_changing_mix(spark, scratch):
    rows = [(i, f"text {i}" + " more" * (i % 2 * 20 + i % 7), "short" if i % 2 == 0 else "long") for i in range(600)]
    mix = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "")
    order = [r.doc_id for r in mix.collect()]
    early = order[:len(order) // 4]
    first_pass = lambda ids, odd: len({i for i in ids if i % 2 == odd})
    assert first_pass(early, 0) > 1.5 * first_pass(early, 1)
    mix.write.option("maxRecordsPerFile", 50).parquet(f"{scratch}/mix")
    placed = corpus_pipeline.assign_shards(spark, spark.read.parquet(f"{scratch}/mix"), "").collect()
    shard = {r.doc_id: r.shard for r in placed}
    for s in range(8):
        own = sorted((r.place, r.doc_id) for r in placed if r.shard == s)
        assert own == list(enumerate(i for i in order if shard[i] == s))


def test_rebalancing_moves_few_slots(spark, docs, corpus, scratch):
    sizes = np.random.default_rng(4).integers(0, 1000, sharding.SLOTS).astype(float)
    first = sharding.rebalance(np.arange(sharding.SLOTS) % 8, sizes, 8)
    load = np.bincount(first, sizes)
    assert load.max() - load.min() < 10
    grown = sharding.rebalance(first, sizes, 9)
    assert (grown != first).mean() < 0.13  # a ninth of all records must move
    placed = sharding.shard_records(docs, 4, folder=f"{scratch}/map").collect()
    assert len(placed) == len(corpus)
    for shard in range(4):
        assert sorted(r.place for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    sharding.shard_records(docs, 5, folder=f"{scratch}/map").count()
    assert sharding.load_map(spark, f"{scratch}/map")[0] == 1 and sharding.load_map(spark, f"{scratch}/map", 0)[1].max() == 3


def test_archive_round_trip_and_assembly(spark, scratch):
    long = "<p>" + "x\r\n\r\ny" * 40
    pages = [(1, long), (2, long), (3, "short"), (4, "short"), (5, None), (6, "ends\r\n"), (7, "ends\r\n\r\n"), (8, "WARC/1.1\r\n\r\n")]
    marked = warc.mark_revisits(spark.createDataFrame(pages, "id bigint, payload string"), "id")
    none = F.lit(None).cast("string")
    responses = marked.select(F.concat(F.lit("r:"), "id").alias("record_id"), "record_type", F.lit("http://a/").alias("target_uri"),
                              none.alias("concurrent_to"), F.concat(F.lit("r:"), "first_key").alias("refers_to"), "payload_digest",
                              warc.http_response(F.col("payload"), F.col("record_type") == "response").alias("block"))
    request = spark.createDataFrame([("q:1", "request", "http://a/", "r:1", None, None, "GET / HTTP/1.1\r\n\r\n")], responses.schema)
    warc.write_archive(responses.union(request), f"{scratch}/warc")
    captures = {r.capture_id: r for r in warc.assemble_captures(warc.read_archive(spark, f"{scratch}/warc")).collect()}
    assert len(captures) == len(pages)
    for i, payload in pages:
        found, data = captures[f"r:{i}"], (payload or "").encode()
        assert (found.response.payload_bytes, found.response.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found.response.payload == (None if i == 2 else data)
    assert captures["r:2"].response.refers_to == "r:1" and captures["r:1"].request.record_id == "q:1" and captures["r:2"].request is None


def test_url_rules_and_link_graph(spark):
    rules = spark.createDataFrame([("good.org", "/", "allow"), ("bad.com", "/", "block"), ("bad.com", "/ok/", "allow")],
                                  "host string, path string, verdict string")
    link = lambda host: f'<a href="https://{host}/p">x</a>'
    pages = [(1, "http://www.GOOD.org/a?b", link("friend.net")), (2, "http://bad.com/x", ""), (3, "http://bad.com/ok/1#f", ""),
             (4, "https://spam.info/", link("bad.com")), (5, "https://friend.net", ""), (6, None, None), (7, "no-scheme/x", "")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {
        1: ("good.org/", "allow"), 2: ("bad.com/", "block"), 3: ("bad.com/ok/", "allow"), 4: (None, "block"), 5: (None, "allow"),
        6: (None, "allow"), 7: (None, "allow")}
    assert (got[1].host, got[1].path, got[6].host, got[7].path) == ("www.good.org", "/a", "", "")


def test_models_learn_and_score_held_out_texts(spark):
    rng = random.Random(5)
    words = {"en": ["the", "house", "with", "river", "stone"], "fr": ["maison", "rivière", "avec", "pierre", "été"]}
    rows = []
    for i in range(400):
        lang = ("en", "fr")[i % 2]
        bad = i % 5 == 0
        rows.append((i, " ".join(rng.choices(words[lang], k=40) + ["dreadful"] * bad), lang, int(bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 - 34!")], "doc_id bigint, text string")
    model = toxicity.train_model(table, table.where("doc_id < 300"))
    scored = toxicity.with_toxicity(table, model).where("doc_id >= 300").collect()
    assert min(r.toxicity for r in scored if r.toxic) > max(r.toxicity for r in scored if not r.toxic)
    assert len({r.toxicity for r in toxicity.with_toxicity(odd, model).collect()}) == 1  # no known words
    parser = language.learn_languages(table.where("doc_id < 300"))
    assert all(r.language == r.lang for r in language.with_language(table, parser).where("doc_id >= 300").collect())
    assert {r.language for r in language.with_language(odd, parser).collect()} == {"und"}
    assert toxicity.train_model(table, table.limit(0)) is None and language.learn_languages(table.limit(0)) is None


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert neardup.near_duplicates(none).count() == substrings.remove_repeats(none).count() == 0
    assert decontamination.find_benchmark_passages(none, benchmark).count() == sharding.shard_records(none, 3).count() == 0
    weights = spark.createDataFrame([], "source string, weight_start double, weight_end double")
    assert mixing.curriculum(none, weights).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<bigint>")
    assert vector_search.top_k(vectors, F.lit(True), 5).count() == 0


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900, 20_000):
        first = rng.integers(0, 2**63, size, dtype=np.uint64)
        second = np.concatenate([first[size // 5:], rng.integers(0, 2**63, size // 7, dtype=np.uint64)])
        a, b = neardup.bitmaps([np.unique(first), np.unique(second)])
        differing = sum(int(x).bit_count() for x in a ^ b)
        assert differing <= len(np.setxor1d(first, second))
        assert differing > 0 or size == 1


def test_mixed_sources_tell_each_document_its_places_in_the_stored_order(spark, docs, scratch):
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.mixed_sources(spark, scratch).collect()
    assert len(rows) == spark.read.parquet(f"{scratch}/documents.parquet").count()
    mix = sorted((place, run.position) for r in rows for place, run in zip(r.places, r.runs, strict=True))
    assert [place for place, _ in mix] == list(range(len(mix)))
    assert [at for _, at in mix] == sorted(at for _, at in mix)
    assert all(r.taken == sum(run.taken for run in r.runs) for r in rows)
