"""Ratings jobs over the ``ratings`` and ``movies`` tables of a data folder.

Each job is ``job(spark, data_dir) -> DataFrame`` and uses the library
defaults (500 reviews and mean 3.5; 2500 reviews; top 10; 1000 reviews and
top 8; exactly 10 reviews for co-rater pairs).  The ``*_SQL`` constants state
the same results in DuckDB SQL over views named after the tables; the test
suite compares the two.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.operators import recommend as C
from tessera.plans import search
from tessera.session import fresh_dir, read_table
from tessera.sources.delimited import read_csv_back, scan_delimited, sink_csv

log = logging.getLogger(__name__)


def _rm(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")


def well_rated_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with at least 500 reviews and a mean rating of at least 3.5."""
    return R.count_well_rated(read_table(spark, data_dir, "ratings"))


def most_reviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with at least 2500 reviews, with catalogue id and name."""
    return R.most_reviewed(*_rm(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest mean ratings with catalogue id and name."""
    return R.top_rated(*_rm(spark, data_dir))


def top_rated_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight highest mean ratings among movies with 1000+ reviews."""
    return R.top_rated_popular(*_rm(spark, data_dir))


def common_interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-rater pairs of movies with exactly 10 reviews, with the name."""
    return R.common_interests(*_rm(spark, data_dir))


def common_interest_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of co-rater pair rows."""
    return R.count_common_interests(*_rm(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return R.approx_distinct_raters(read_table(spark, data_dir, "ratings"))


def recommendation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicted ratings on held-out ones, beside that of the mean."""
    return C.taste_error(read_table(spark, data_dir, "ratings"))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user that the user has not rated, best first.
    The error on held-out ratings is logged before the final model learns
    from all of them."""
    ratings = read_table(spark, data_dir, "ratings")
    numbered = C.numbered_ratings(ratings)
    report = C.taste_error(ratings, numbered=numbered).first()
    logging.getLogger(__name__).warning(
        "held-out ratings: %d, error %s, error of the mean %s", *report)
    return C.recommend(ratings, numbered=numbered)


def genre_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listed genre of each catalogue row and its display group."""
    return R.first_genre_group(read_table(spark, data_dir, "movies"))


_STATS = """
  SELECT movie_id, count(user_id) AS reviews, avg(rating) AS avg_rating
  FROM ratings GROUP BY movie_id
"""

WELL_RATED_MOVIE_COUNT_SQL = f"""
SELECT count(*) AS movies FROM ({_STATS}) s
WHERE reviews >= 500 AND avg_rating >= 3.5
"""

MOST_REVIEWED_MOVIES_SQL = f"""
SELECT m.movie_id, m.name, s.reviews
FROM ({_STATS}) s LEFT JOIN movies m ON s.movie_id = m.movie_id
WHERE s.reviews >= 2500
ORDER BY s.reviews DESC, m.name ASC NULLS FIRST, s.movie_id
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT m.movie_id, m.name, s.avg_rating
FROM ({_STATS}) s LEFT JOIN movies m ON s.movie_id = m.movie_id
ORDER BY s.avg_rating DESC NULLS LAST, m.name ASC NULLS FIRST, s.movie_id
LIMIT 10
"""

TOP_RATED_POPULAR_MOVIES_SQL = f"""
SELECT m.name, s.avg_rating, s.reviews AS review_count, m.genre
FROM ({_STATS}) s LEFT JOIN movies m ON s.movie_id = m.movie_id
WHERE s.reviews >= 1000
ORDER BY s.avg_rating DESC NULLS LAST, m.name ASC NULLS FIRST,
         m.genre ASC NULLS FIRST, s.movie_id
LIMIT 8
"""

_PAIR_VIEW = f"""
  SELECT r.user_id AS uid, m.name, r.movie_id AS mid
  FROM ({_STATS}) s
  JOIN ratings r ON r.movie_id = s.movie_id
  LEFT JOIN movies m ON m.movie_id = s.movie_id
  WHERE s.reviews = 10
"""

COMMON_INTEREST_PAIRS_SQL = f"""
WITH v AS ({_PAIR_VIEW})
SELECT a.uid AS user_a, b.uid AS user_b, a.name
FROM v a JOIN v b ON a.mid = b.mid AND a.uid < b.uid
"""

COMMON_INTEREST_PAIR_COUNT_SQL = f"""
WITH v AS ({_PAIR_VIEW})
SELECT count(*) AS pairs FROM v a JOIN v b ON a.mid = b.mid AND a.uid < b.uid
"""

GENRE_RECODE_SQL = """
SELECT movie_id, first_genre,
       CASE WHEN first_genre IN ('Action', 'Adventure', 'Thriller') THEN 'action'
            WHEN first_genre = 'Comedy' THEN 'comedy'
            WHEN first_genre = 'Drama' THEN 'drama'
            WHEN first_genre = 'Horror' THEN 'horror'
            ELSE 'other' END AS "group"
FROM (SELECT movie_id,
             CASE WHEN genre IS NULL THEN NULL
                  WHEN strpos(genre, '|') = 0 THEN genre
                  ELSE substr(genre, 1, strpos(genre, '|') - 1) END AS first_genre
      FROM movies)
"""


MOVIES_SCHEMA = "movie_id bigint, name string, genre string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, timestamp bigint"


def import_ratings_text(spark: SparkSession, movies_path: str, ratings_path: str,
                        sep: str = "%") -> DataFrame:
    """Load the catalogue and ratings from headerless delimited text under
    declared schemas, register them as the ``movies`` and ``ratings`` views
    for SQL, and return the ratings.  Empty fields load as NULL."""
    movies = scan_delimited(spark, movies_path, MOVIES_SCHEMA, sep)
    ratings = scan_delimited(spark, ratings_path, RATINGS_SCHEMA, sep)
    movies.createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")
    return ratings


def export_movies_csv(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as standard headerless CSV (quoted where needed,
    CR LF line ends, no trimming), replacing the folder, and read it back."""
    sink_csv(movies.select("movie_id", "name", "genre"), path)
    return read_csv_back(spark, path, MOVIES_SCHEMA)


def movies_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movie catalogue as CSV and return what a reader gets back."""
    return export_movies_csv(spark, read_table(spark, data_dir, "movies"),
                             fresh_dir(spark, "movies-csv"))


def ratings_script_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ratings and search script: run the count, top-list, pair
    and text-search queries and write each result as CSV into its own
    folder.  Returns one row per output: query name, folder and the number
    of rows read back from it."""
    root = fresh_dir(spark, "ratings-script")
    steps = [
        ("well_rated_movie_count", well_rated_movie_count),
        ("most_reviewed_movies", most_reviewed_movies),
        ("top_rated_movies", top_rated_movies),
        ("top_rated_popular_movies", top_rated_popular_movies),
        ("common_interest_pairs", common_interest_pairs),
        ("common_interest_pair_count", common_interest_pair_count),
        ("overview_any_term_count", search.overview_any_term_count),
        ("overview_near_ids", search.overview_near_ids),
        ("overview_far_ids", search.overview_far_ids),
    ]

    def run(step):
        name, job = step
        folder = f"{root}/{name}"
        sink_csv(job(spark, data_dir), folder)
        return name, folder

    # The queries are independent, so their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(run, steps))
    # Count CSV records, not lines: a quoted value may hold a line break.
    summaries = [
        spark.read.csv(folder, schema="c0 string", multiLine=True, quote='"', escape='"')
        .agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("query"), F.lit(folder).alias("folder"), "rows")
        for name, folder in written]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


MOVIES_AS_TABLE_SQL = """
SELECT movie_id, nullif(name, '') AS name, nullif(genre, '') AS genre FROM movies
"""

RATINGS_AS_TABLE_SQL = "SELECT user_id, movie_id, rating, timestamp FROM ratings"


def load_current_ratings(ratings: DataFrame, movies: DataFrame, folder: str) -> dict[str, int]:
    """Write the clean ratings to ``folder/ratings`` and every unusable row
    with its reason to ``folder/quarantine``.  Returns how many rows were
    read, kept, merged into a kept one, and set aside."""
    spark = ratings.sparkSession
    R.current_ratings(ratings, movies).write.parquet(f"{folder}/ratings")
    (ratings.withColumn("reason", R.unusable_reason()).filter("reason is not null")
     .write.parquet(f"{folder}/quarantine"))
    read = ratings.count()
    kept, aside = (spark.read.parquet(f"{folder}/{name}").count() for name in ("ratings", "quarantine"))
    report = {"read": read, "kept": kept, "merged": read - kept - aside, "set_aside": aside}
    log.info("ratings loaded into %s: %s", folder, report)
    return report


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every user's latest rating of each movie, with the unusable rows
    set aside, and return the clean table."""
    folder = fresh_dir(spark, "current-ratings")
    load_current_ratings(*_rm(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/ratings")


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp,
       count(DISTINCT (timestamp, rating)) AS versions,
       movie_id IN (SELECT movie_id FROM movies) AS in_catalogue
FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, movie_id
"""
