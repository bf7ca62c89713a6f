import os

import pytest
from tessera.plans import ratings as R
from tessera.plans import search as S
from tests.oracle import assert_same, duck


def test_postings_saved_in_term_order(spark, sf001):
    got = S.overview_postings(spark, sf001)
    assert_same(got, duck(sf001, S.OVERVIEW_POSTINGS_SQL))
    terms = [r.term for r in got.select("term").collect()]
    assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))


def test_movies_csv_round_trip(spark, sf001):
    assert_same(R.movies_csv_export(spark, sf001), duck(sf001, R.MOVIES_AS_TABLE_SQL))


def test_csv_quoting_and_blanks(spark, scratch):
    # Made-up catalogue rows with commas, quotes, line breaks and blanks.
    rows = [(1, ' a, "b" ', "x|y"), (2, "line\nbreak", None), (3, "  ", ""), (None, "z", "q")]
    df = spark.createDataFrame(rows, R.MOVIES_SCHEMA)
    path = os.path.join(scratch, "m")
    back = R.export_movies_csv(spark, df, path)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    want = sorted([(1, ' a, "b" ', "x|y"), (2, "line\nbreak", None), (3, "  ", None),
                   (None, "z", "q")], key=repr)
    assert got == want
    text = "".join(open(os.path.join(path, f), newline="").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert '1," a, ""b"" ",x|y\r\n' in text
    # A folder this run did not make is never replaced.
    with pytest.raises(Exception):
        R.export_movies_csv(spark, df.limit(1), path)


def test_csv_export_replaces_its_own_output(spark):
    from tessera.session import fresh_dir
    df = spark.createDataFrame([(1, "a", None), (2, "b", "c")], R.MOVIES_SCHEMA)
    path = fresh_dir(spark, "movies-test")
    assert R.export_movies_csv(spark, df, path).count() == 2
    assert R.export_movies_csv(spark, df.limit(1), path).count() == 1


def test_percent_text_import_registers_views(spark, scratch):
    mp, rp = os.path.join(scratch, "movies.txt"), os.path.join(scratch, "ratings.txt")
    with open(mp, "w") as f:
        f.write("1%Heat %Action|Crime\n2%%Drama\n")
    with open(rp, "w") as f:
        f.write("7%1%4.5%1500000000\n%2%%1500000001\n7%1%4.5%1500000000\n")
    ratings = R.import_ratings_text(spark, mp, rp)
    rows = sorted((tuple(r) for r in ratings.collect()), key=repr)
    assert rows == sorted([(7, 1, 4.5, 1500000000), (None, 2, None, 1500000001),
                           (7, 1, 4.5, 1500000000)], key=repr)
    names = spark.sql("SELECT name FROM movies ORDER BY movie_id").collect()
    assert [r.name for r in names] == ["Heat ", None]


def test_script_writes_every_result(spark, sf001):
    rows = {r.query: r.rows for r in R.ratings_script_outputs(spark, sf001).collect()}
    assert set(rows) == {"well_rated_movie_count", "most_reviewed_movies", "top_rated_movies",
                         "top_rated_popular_movies", "common_interest_pairs",
                         "common_interest_pair_count", "overview_any_term_count",
                         "overview_near_ids", "overview_far_ids"}
    assert rows["well_rated_movie_count"] == 1
    assert rows["common_interest_pairs"] == R.common_interest_pair_count(spark, sf001).first().pairs
    assert rows["top_rated_movies"] == R.top_rated_movies(spark, sf001).count()
