"""Reading the original text and CSV layouts without losing or mixing up anything. All rows are made up for the tests."""

import pytest

from quarry.plans.graph import text_files_report
from quarry.plans.ratings import csv_reports
from quarry.session import materialize
from quarry.sinks.files import write_csv

TITLES = ['Plain', ' outer spaces ', 'a "quote", a comma', "two\nlines", "carriage\rreturn", "both\r\nat once", "back\\slash", '\\"', "Ünïcode 日本", "", '"', ",", "\n"]


@pytest.fixture()
def study(spark, scratch):
    movies = [(i, t, "Drama|Thriller" if i % 2 else "(no genres listed)") for i, t in enumerate(TITLES)]
    write_csv(spark.createDataFrame(movies, "movieId bigint, title string, genres string"), f"{scratch}/movies")
    ratings = [(u, i, None if i == 2 else 0.5 + (i + u) % 9 / 2, 1_500_000_000) for i in range(len(TITLES)) for u in range(3)] + [(1, 99, 5.0, 1)]
    write_csv(spark.createDataFrame(ratings, "userId bigint, movieId bigint, rating double, timestamp bigint"), f"{scratch}/ratings")
    tags = [(1, 1, "action", 1), (2, 1, "action", 1), (1, 3, " action", 1), (1, 4, "action", 1), (1, 5, "act\nion", 1)]
    write_csv(spark.createDataFrame(tags, "userId bigint, movieId bigint, tag string, timestamp bigint"), f"{scratch}/tags")
    return [f"{scratch}/{t}" for t in ("movies", "ratings", "tags")]


def test_odd_titles_survive_the_csv_files(spark, study, scratch):
    rows = csv_reports(spark, *study, out=f"{scratch}/out", k=3).collect()
    report = lambda name: {r.movie_id: (r.title, r.avg_rating) for r in rows if r.report == name}
    mean = lambda i: None if i == 2 else sum(0.5 + (i + u) % 9 / 2 for u in range(3)) / 3
    assert report("average") == {i: (t, mean(i)) for i, t in enumerate(TITLES)}
    assert sorted(report("lowest")) == sorted(sorted((i for i in range(len(TITLES)) if i != 2), key=lambda i: (mean(i), i))[:3])
    assert (set(report("tag")), set(report("tag_genre"))) == ({1, 4}, {1})
    with pytest.raises(FileExistsError):
        csv_reports(spark, *study, out=f"{scratch}/out")


def test_reports_store_averages_instead_of_ratings(spark, study, monkeypatch):
    stored = []

    def noted(df, path):
        table = materialize(df, path)
        stored.append(table)
        return table

    monkeypatch.setattr("quarry.plans.ratings.materialize", noted)
    csv_reports(spark, *study)
    assert len(stored) == 7 and not any("rating" in t.columns for t in stored)
    assert max(t.count() for t in stored) == len(TITLES) + 1


def test_malformed_lines_are_set_aside(spark, scratch):
    text = lambda name, *lines: spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/{name}")
    text("friends", "1\t2,3", "2\t1,3", "3\t1,2,x", "1\t2,3", "4 1", "5\t1\t2", "", "six\t1", "7\t")
    whole = "{0},A{0},B,1 Road,Town,TX,01234,USA,u{0},1/2/1990"
    text("profiles", whole.format(1), whole.format(1), "2,A2,B,1 Road, Flat 2,Town,TX,01234,USA,u2,1/2/1990", "3,A3,B,1 Road", "", "x" + whole.format(1), "3,,,,,,,,,")
    got = text_files_report(spark, f"{scratch}/friends", f"{scratch}/profiles", f"{scratch}/out")
    first, second = "A1\tB,1 Road,Town,TX,01234,USA,u1,1/2/1990", "A2\tB,1 Road, Flat 2,Town,TX,01234,USA,u2"
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (1, 1, 2, 1, f"1  {first}  {second}"), (2, 1, 3, 1, f"1  {first}  \t,,,,,,,"), (3, 2, 3, 1, f"1  {second}  \t,,,,,,,")]
    read = lambda name: sorted(r.value for r in spark.read.text(f"{scratch}/out/{name}").collect())
    assert read("malformed_friends") == ["", "4 1", "5\t1\t2", "six\t1"]
    assert read("malformed_profiles") == ["", "3,A3,B,1 Road", "x" + whole.format(1)]
    assert [r.value for r in spark.read.text(f"{scratch}/out/report").collect()] == [r.line for r in got.orderBy("rank").collect()]
