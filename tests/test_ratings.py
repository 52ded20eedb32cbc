import pytest

from quarry.operators import ratings as R
from quarry.sinks.files import write_csv
from quarry.sources.movielens import read_csv_table

# A made-up catalogue, ratings and tags for the test.
MOVIES = 'movieId,title,genres\n1,"Say ""Hi"", Again (2001)",Action|Thriller\n2,Quiet (1999),Drama\n' \
         '3,Chase (2005),Thriller\n4,Unrated (2010),Action|Thriller\n'
RATINGS = "userId,movieId,rating\n1,1,4.0\n2,1,5.0\n1,2,2.0\n2,2,3.0\n1,3,2.5\n1,99,1.0\n"
TAGS = "userId,movieId,tag\n1,1,action\n2,1,action\n1,2,action\n1,3,Action\n1,4,action\n"


@pytest.fixture()
def tables(spark, scratch):
    out = []
    for name, text in (("movies", MOVIES), ("ratings", RATINGS), ("tags", TAGS)):
        path = f"{scratch}/{name}.csv"
        with open(path, "w") as f:
            f.write(text)
        out.append(read_csv_table(spark, path, name))
    return out


def test_csv_reader_keeps_quoted_titles(tables):
    movies, _, _ = tables
    titles = {r["movie_id"]: r["title"] for r in movies.collect()}
    assert titles[1] == 'Say "Hi", Again (2001)'


def test_golden_joins_and_averages(tables):
    movies, ratings, tags = tables
    assert R.rated_movies(movies, ratings).count() == 5
    assert R.tagged_ratings(movies, ratings, tags).count() == 7
    got = {r["movie_id"]: r["avg_rating"] for r in R.average_ratings(movies, ratings).collect()}
    assert got == {1: 4.5, 2: 2.5, 3: 2.5}
    low = R.lowest_rated(movies, ratings, 1).collect()
    assert [(r["rank"], r["movie_id"]) for r in low] == [(1, 2)]
    tag = {r["movie_id"]: r["avg_rating"] for r in R.ratings_for_tag(movies, ratings, tags, "action").collect()}
    assert tag == {1: 4.5, 2: 2.5}
    both = R.ratings_for_tag_and_genre(movies, ratings, tags, "action", "Thriller").collect()
    assert [(r["movie_id"], r["avg_rating"], r["genres"]) for r in both] == [(1, 4.5, "Action|Thriller")]


def test_csv_writer_fails_when_output_exists(tables, scratch):
    movies, ratings, _ = tables
    out = f"{scratch}/avg"
    write_csv(R.average_ratings(movies, ratings), out)
    with pytest.raises(Exception):
        write_csv(R.average_ratings(movies, ratings), out)


def test_stats_and_genres(spark, tables):
    movies, ratings, _ = tables
    st = {r["movie_id"]: r for r in R.rating_stats(movies, ratings).collect()}
    assert st[1]["median_rating"] == 4.5 and st[1]["var_rating"] == 0.25 and st[1]["n"] == 2
    g = {r["genre"]: (r["movies"], r["ratings"], r["avg_rating"]) for r in R.genre_averages(movies, ratings).collect()}
    assert g["Thriller"] == (2, 3, pytest.approx(11.5 / 3))
    assert g["Drama"] == (1, 2, 2.5)


def test_checks_count_every_rule(spark):
    movies = spark.createDataFrame([(1, "A", "x"), (1, "A2", "x"), (2, "B", "y")], "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (1, 1, 4.0), (1, 1, 4.0), (2, 2, None), (3, 2, 3.3), (4, 9, 1.0)],
        "user_id bigint, movie_id bigint, rating double",
    )
    tags = spark.createDataFrame([(1, 1, " "), (1, 1, " "), (2, 8, "a")], "user_id bigint, movie_id bigint, tag string")
    summary, bad_r, bad_t = R.rating_checks(movies, ratings, tags)
    got = {(r["table_name"], r["check_name"]): r["failing_rows"]
           for r in R.check_summary(summary, bad_r, bad_t).collect()}
    assert got == {
        ("movies", "repeated_id"): 2, ("ratings", "null_rating"): 1, ("ratings", "bad_rating"): 1,
        ("ratings", "unknown_movie"): 1, ("ratings", "repeated_row"): 2, ("tags", "unknown_movie"): 1,
        ("tags", "repeated_row"): 1, ("tags", "blank_tag"): 2,
    }


def test_checks_write_out_every_copy_of_a_repeated_row(spark, monkeypatch):
    monkeypatch.setattr(R, "REPEAT_RUN", 3)
    movies = spark.createDataFrame([(1, "A", "x")], "movie_id bigint, title string, genres string")
    tags = spark.createDataFrame([], "user_id bigint, movie_id bigint, tag string")
    for copies in (1, 2, 3, 4, 5, 7, 8):
        ratings = spark.createDataFrame([(1, 1, 4.0)] * copies, "user_id bigint, movie_id bigint, rating double")
        assert R.rating_checks(movies, ratings, tags)[1].count() == copies - 1


def test_similar_movies_need_common_raters_and_different_scores(spark):
    movies = spark.createDataFrame([(i, "t", "g") for i in (1, 2, 3, 4)], "movie_id bigint, title string, genres string")
    rows = []
    for u in range(25):
        rows += [(u, 1, u % 5 + 0.5), (u, 2, 5.0 - u % 5), (u, 3, 4.0), (u, 9, 1.0)]
    # A re-rating counts as part of the rater's mean; null ratings and raters don't count.
    rows += [(0, 1, 0.5), (0, 1, None), (None, 1, 5.0), (None, 2, 5.0)] + [(u, 4, float(u % 3)) for u in range(19)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = sorted(tuple(r) for r in R.similar_movies(movies, ratings).collect())
    assert got == [(1, 2, 25, -1.0), (1, 3, 25, None), (2, 3, 25, None)]


def test_averages_stand_for_ratings_with_nulls_and_repeats(spark):
    movies = spark.createDataFrame([(1, "A", "Drama"), (1, "A", "Drama"), (2, "B", "Thriller"), (3, "C", "Thriller"), (4, "D", "")],
                                   "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, 3.0), (1, 1, 3.0), (2, 1, 0.5), (1, 2, None), (1, 3, 4.5), (2, 3, None), (1, None, 1.0), (1, 9, 1.0)],
                                    "user_id bigint, movie_id bigint, rating double")
    tags = spark.createDataFrame([(m, t) for m in (1, 2, 2, 3, 9, None) for t in ("x", None)], "movie_id bigint, tag string")
    averages = R.movie_averages(ratings)
    for report in (lambda r: R.average_ratings(movies, r), lambda r: R.lowest_rated(movies, r, 2), lambda r: R.ratings_for_tag(movies, r, tags, "x"),
                   lambda r: R.ratings_for_tag_and_genre(movies, r, tags, "x", "Thriller")):
        rows = report(ratings).collect()
        assert rows and sorted(map(str, rows)) == sorted(map(str, report(averages).collect()))
