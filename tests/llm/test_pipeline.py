"""The stages from raw documents to shards keep what is not theirs to drop. All rows are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quarry.llm import url_filter

# Columns of the documents that bear the names of the operators' results.
CLASH = ["toxicity", "_text", "n_words", "hit_spans", "hit_items", "_text_hash", "text_hash", "features", "n"]
SCHEMA = "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in CLASH)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(9)
    word = lambda: rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow yew ash".split()) + str(rng.randrange(30))
    text = lambda n, *more: " ".join([*(word() for _ in range(n)), *more])
    rows = [(i, text(60, *["vile", "slur", "scum"] * (i % 3 == 0))) for i in range(150)]
    copied = text(80)
    passage = text(15)
    rows += [(200, copied), (201, copied), (202, copied + " end"), (203, text(20) + " " + passage), (204, None), (205, ""), (206, " \n"), (None, text(30))]
    docs = [(i, t, rng.choice(["a", "b", None]), *(f"{c} {i}" for c in CLASH)) for i, t in rows]
    spark.createDataFrame([*docs, docs[-2]], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", passage), ("y", None), (None, "alder")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage,dropped", [
    (corpus_pipeline.drop_toxic, set(range(0, 150, 3))), (corpus_pipeline.drop_near_duplicates, {201, 202}), (corpus_pipeline.drop_contaminated, {203})])
def test_filters_drop_their_documents_and_change_no_column(spark, folder, stage, dropped):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got, there = stage(spark, docs, folder), Counter(map(tuple, docs.collect()))
    assert got.columns == docs.columns
    kept = Counter(map(tuple, got.collect()))
    assert {row[0] for row in there - kept if row not in kept} == dropped
    assert not kept - there


def test_all_stages_in_turn(spark, folder):
    placed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in placed} == {i for i in range(150) if i % 3} | {200, 204, 205, 206, None}
    assert all(r[c] == f"{c} {r.doc_id}" for r in placed for c in CLASH)
    for shard in {r.shard for r in placed}:
        assert sorted(r.place for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_a_public_suffix_passes_on_no_distrust(spark):
    pages = spark.createDataFrame([(i, f"https://{h}/") for i, h in enumerate(
        ["bad.co.uk", "www.bad.co.uk", "www.good.co.uk", "good.co.uk", "library.co.uk"])], "page_id bigint, url string").selectExpr("*", "'' AS html")
    rules = spark.createDataFrame([("bad.co.uk", "/", "block")], "host string, path string, verdict string")
    got = {r.host: (r.verdict, r.distrust) for r in url_filter.judge_urls(pages, rules).collect()}
    assert {h for h, (verdict, _) in got.items() if verdict == "block"} == {"bad.co.uk", "www.bad.co.uk"}
    assert {got[h][1] for h in ("good.co.uk", "www.good.co.uk", "library.co.uk")} == {None}
