from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.plans import ratings as P
from tests.oracle import assert_same, duck

CASES = [
    (P.well_rated_movie_count, P.WELL_RATED_MOVIE_COUNT_SQL, False),
    (P.most_reviewed_movies, P.MOST_REVIEWED_MOVIES_SQL, True),
    (P.top_rated_movies, P.TOP_RATED_MOVIES_SQL, True),
    (P.top_rated_popular_movies, P.TOP_RATED_POPULAR_MOVIES_SQL, True),
    (P.common_interest_pairs, P.COMMON_INTEREST_PAIRS_SQL, False),
    (P.common_interest_pair_count, P.COMMON_INTEREST_PAIR_COUNT_SQL, False),
    (P.genre_recode, P.GENRE_RECODE_SQL, False),
]


def test_ratings_jobs_match_sql(spark, sf001, sf0001):
    for data in (sf0001, sf001):
        for job, sql, ordered in CASES:
            assert_same(job(spark, data), duck(data, sql), ordered=ordered)


def _small(spark):
    movies = spark.createDataFrame(
        [(1, "B", "Drama|Comedy"), (2, "A", None)],
        "movie_id long, name string, genre string")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 4.0), (2, 1, 4.0), (1, 2, 4.0), (None, 2, 4.0),
         (3, 9, 4.0)],
        "user_id long, movie_id long, rating double")
    return ratings, movies


def test_top_rated_keeps_unmatched_movies_first(spark):
    ratings, movies = _small(spark)
    rows = R.top_rated(ratings, movies).collect()
    assert [tuple(r) for r in rows] == [(None, None, 4.0), (2, "A", 4.0), (1, "B", 4.0)]


def test_pairs_multiply_repeated_ratings(spark):
    ratings, movies = _small(spark)
    rows = R.common_interests(ratings, movies, reviews=3).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2, "B"), (1, 2, "B")]
    assert R.count_common_interests(ratings, movies, 3).first().pairs == 2


def test_duplicate_catalogue_rows_multiply_pairs(spark):
    ratings, movies = _small(spark)
    movies2 = movies.unionByName(movies.filter("movie_id = 1"))
    assert R.count_common_interests(ratings, movies2, 3).first().pairs == 8


def test_well_rated_counts_uncatalogued_movies(spark):
    ratings, _ = _small(spark)
    assert R.count_well_rated(ratings, 1, 3.5).first().movies == 3
    assert R.count_well_rated(ratings, 2, 4.5).first().movies == 0


def test_approx_distinct_raters_close_to_exact(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    exact = ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("exact"))
    est = R.approx_distinct_raters(ratings)
    both = est.join(exact, "movie_id").collect()
    assert len(both) == ratings.select("movie_id").distinct().count()
    for r in both:
        assert r.raters >= 0
        if r.exact < 20:
            assert abs(r.raters - r.exact) <= 1
        else:
            assert abs(r.raters - r.exact) <= 0.05 * r.exact


def test_genre_groups(spark):
    movies = spark.createDataFrame(
        [Row(movie_id=1, genre="Thriller|Drama"), Row(movie_id=2, genre="comedy"),
         Row(movie_id=3, genre=None), Row(movie_id=4, genre="Horror")],
        "movie_id long, genre string")
    got = {r.movie_id: (r.first_genre, r.group)
           for r in R.first_genre_group(movies).collect()}
    assert got == {1: ("Thriller", "action"), 2: ("comedy", "other"),
                   3: (None, "other"), 4: ("Horror", "horror")}
