import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import stats
from quarry.sources.numbers import parse_number_lines, read_number_text

GOLDEN = [
    ([1, 2, 3, 4], (4, 10, 30), (2.5, 1.25), (2, 3), (1, 4, 2.5)),
    ([-7, 0], (2, -7, 49), (-3.5, 12.25), (-3, 15), (-7, 0, -3.5)),
    ([1, 1, 10], (3, 12, 102), (4.0, 18.0), (4, 18), (1, 10, 1.0)),
    ([46341], (1, 46341, 2147488281), (46341.0, 0.0), (46341, 0), (46341, 46341, 46341.0)),
    ([], (0, None, None), (None, None), (None, None), (None, None, None)),
]


def values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x bigint")


@pytest.mark.parametrize("xs,mom,mv,mvi,mmm", GOLDEN)
def test_golden_summaries(spark, xs, mom, mv, mvi, mmm):
    df = values(spark, xs)
    m = stats.moments(df).first()
    assert (m["n"], m["total"], m["total_sq"]) == mom
    r = stats.mean_variance(df).first()
    assert (r["mean"], r["variance"]) == mv
    i = stats.mean_variance_integer(df).first()
    assert (i["mean_int"], i["variance_int"]) == mvi
    mm = stats.min_max(df).first()
    med = stats.exact_median(df).first()
    assert (mm["min_value"], mm["max_value"], med["median"]) == mmm


def test_parse_accepts_and_rejects(spark):
    rows = [
        (1, "a", "42"), (2, "a", " +7\r"), (3, "a", "-0012"), (4, "a", "\t9\n"),
        (5, "a", "9223372036854775807"), (6, "a", "-9223372036854775808"),
        (7, "a", "9223372036854775808"), (8, "a", "1.5"), (9, "a", "1e3"), (10, "a", "NaN"),
        (11, "a", "0x1F"), (12, "a", "1 2"), (13, "a", ""), (14, "a", "   "),
        (15, "a", "١٢"), (16, "a", "+"), (17, "a", "--1"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, source string, value_text string")
    vals, bad = parse_number_lines(lines)
    got = {r["line_id"]: r["x"] for r in vals.collect()}
    assert got == {1: 42, 2: 7, 3: -12, 4: 9, 5: 2**63 - 1, 6: -(2**63)}
    assert sorted(r["line_id"] for r in bad.collect()) == list(range(7, 18))


def test_text_reader_round_trip(spark, scratch):
    path = f"{scratch}/numbers.txt"
    with open(path, "w") as f:
        f.write("5\n 6\nseven\n-8\n")
    vals, bad = parse_number_lines(read_number_text(spark, path))
    assert sorted(r["x"] for r in vals.collect()) == [-8, 5, 6]
    assert [r["value_text"] for r in bad.collect()] == ["seven"]


def test_integer_mode_beyond_64_bits(spark):
    xs = [2**62, 2**62 + 3, -5]
    r = stats.mean_variance_integer(values(spark, xs)).first()
    t, s, n = sum(xs), sum(x * x for x in xs), len(xs)
    mean_int = abs(t) // n * (1 if t >= 0 else -1)
    assert r["mean_int"] == mean_int
    assert r["variance_int"] == s // n - mean_int * mean_int


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-(2**40), 2**40), min_size=1, max_size=60), st.integers(0, 100))
def test_merged_moments_equal_whole(spark, xs, cut):
    cut = cut % (len(xs) + 1)
    df = spark.createDataFrame([("s", x) for x in xs], "source string, x bigint")
    first = spark.createDataFrame([("s", x) for x in xs[:cut]], "source string, x bigint")
    second = spark.createDataFrame([("s", x) for x in xs[cut:]], "source string, x bigint")
    merged = stats.merge_moments(stats.moments(first, "x", "source"), stats.moments(second, "x", "source"), "source")
    assert merged.collect() == stats.moments(df, "x", "source").collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=40))
def test_exact_median_matches_sorting(spark, xs):
    got = stats.exact_median(values(spark, xs)).first()["median"]
    ys = sorted(xs)
    n = len(ys)
    want = float(ys[n // 2]) if n % 2 else (ys[n // 2 - 1] + ys[n // 2]) / 2
    assert got == pytest.approx(want, rel=1e-15)


def test_median_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(-1000, 1000)) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.randint(0, 2**41)) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, x bigint")
    got = {r["g"]: (r["n"], r["median"]) for r in stats.exact_median(df, "x", "g").collect()}
    for g in {r[0] for r in rows}:
        ys = sorted(x for k, x in rows if k == g)
        n = len(ys)
        want = float(ys[n // 2]) if n % 2 else (ys[n // 2 - 1] + ys[n // 2]) / 2
        assert got[g] == (n, want)


def test_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    xs = [rng.randint(0, 10**6) for _ in range(5000)]
    df = spark.createDataFrame([("s", x) for x in xs], "source string, x bigint")
    r = stats.approx_quantiles(df, "x", "source").first()
    ys = sorted(xs)
    n = len(ys)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = r[name]
        lo = sum(1 for y in ys if y < v)
        hi = sum(1 for y in ys if y <= v)
        target = -(-p * n // 1)
        assert lo + 1 - 0.01 * n <= target <= hi + 0.01 * n
    assert r["n"] == n


def test_quartiles_of_the_stored_table_within_rank_error(spark, data_dir):
    from quarry.plans.numbers import parsed_values

    values = parsed_values(spark, f"{data_dir}/sf0.01")
    quart = {r["source"]: r for r in stats.approx_quantiles(values, "x", "source").collect()}
    by_source = {}
    for r in values.select("source", "x").collect():
        by_source.setdefault(r["source"], []).append(r["x"])
    import bisect
    import math

    for source, xs in by_source.items():
        xs.sort()
        n = len(xs)
        assert quart[source]["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = quart[source][name]
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            target = math.ceil(p * n)
            assert hi > lo
            assert lo + 1 - 0.01 * n <= target <= hi + 0.01 * n
