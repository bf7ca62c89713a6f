"""Ratings analytics: per-movie review statistics, thresholds, top lists and
co-rater pairs.

Every job aggregates ``ratings`` first (partial aggregation on each
partition, so even a movie holding a large share of all rows costs one small
shuffle) and only then joins the much smaller per-movie table to the
catalogue.  The catalogue has no key: a movie listed twice yields two output
rows, and a rated movie missing from it yields NULL id and name, because the
id is taken from the catalogue side of the left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import recode_category

# Display group of each first-listed genre; every other value is 'other'.
GENRE_GROUPS = {"Action": "action", "Adventure": "action", "Thriller": "action",
                "Comedy": "comedy", "Drama": "drama", "Horror": "horror"}


def movie_stats(ratings: DataFrame) -> DataFrame:
    """One row per rated movie: ``movie_id``, ``reviews`` (rows with a user,
    repeats included), ``rating_rows`` (rows with a rating) and
    ``avg_rating`` (mean of non-null ratings)."""
    return ratings.groupBy("movie_id").agg(
        F.count("user_id").alias("reviews"),
        F.count("rating").alias("rating_rows"),
        F.avg("rating").alias("avg_rating"),
    )


def _with_catalogue(stats: DataFrame, movies: DataFrame,
                    columns=("movie_id", "name", "genre")) -> DataFrame:
    """Left-join per-movie stats to every catalogue row with the same id.
    The stats id survives as ``rated_id``; catalogue columns keep their
    names and are NULL for movies the catalogue lacks."""
    s = stats.withColumnRenamed("movie_id", "rated_id").alias("s")
    m = movies.select(*columns).alias("m")
    return s.join(m, F.col("s.rated_id") == F.col("m.movie_id"), "left")


def count_well_rated(ratings: DataFrame, min_reviews: int = 500,
                     min_avg: float = 3.5) -> DataFrame:
    """Number of movies with at least ``min_reviews`` reviews and a mean
    rating of at least ``min_avg`` (both inclusive)."""
    stats = movie_stats(ratings)
    return stats.filter(
        (F.col("reviews") >= min_reviews) & (F.col("avg_rating") >= min_avg)
    ).agg(F.count(F.lit(1)).alias("movies"))


def most_reviewed(ratings: DataFrame, movies: DataFrame,
                  min_reviews: int = 2500) -> DataFrame:
    """``(movie_id, name, reviews)`` of movies with at least ``min_reviews``
    reviews, by reviews descending, then name, then the rated id."""
    stats = movie_stats(ratings).filter(F.col("reviews") >= min_reviews)
    joined = _with_catalogue(stats, movies, ("movie_id", "name"))
    return joined.orderBy(
        F.col("reviews").desc(), F.col("name").asc_nulls_first(),
        F.col("rated_id").asc(),
    ).select("movie_id", "name", "reviews")


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest mean ratings, no minimum review count:
    ``(movie_id, name, avg_rating)``."""
    joined = _with_catalogue(movie_stats(ratings), movies, ("movie_id", "name"))
    return joined.orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("name").asc_nulls_first(),
        F.col("rated_id").asc(),
    ).limit(k).select("movie_id", "name", "avg_rating")


def top_rated_popular(ratings: DataFrame, movies: DataFrame,
                      min_reviews: int = 1000, k: int = 8) -> DataFrame:
    """The ``k`` highest mean ratings among movies with at least
    ``min_reviews`` reviews: ``(name, avg_rating, review_count, genre)``."""
    stats = movie_stats(ratings).filter(F.col("reviews") >= min_reviews)
    joined = _with_catalogue(stats, movies, ("movie_id", "name", "genre"))
    return joined.orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("name").asc_nulls_first(),
        F.col("genre").asc_nulls_first(), F.col("rated_id").asc(),
    ).limit(k).select(
        "name", "avg_rating", F.col("reviews").alias("review_count"), "genre"
    )


def common_interests(ratings: DataFrame, movies: DataFrame,
                     reviews: int = 10) -> DataFrame:
    """``(user_a, user_b, name)`` for every pair of rating rows of a movie
    with exactly ``reviews`` reviews, ``user_a < user_b``.

    Nothing is de-duplicated: repeated ratings and duplicate catalogue rows
    multiply pairs.  Groups are filtered first, so each movie contributes
    at most ``reviews * (reviews - 1) / 2`` rating pairs.
    The name comes from the first member's catalogue row; the second
    member's catalogue rows multiply the pair as in a join of two views.
    """
    # One row beyond ``reviews`` tells a larger movie apart.  The rank limit
    # applies before the shuffle too, so a hot movie sends that few rows per task.
    first = Window.partitionBy("movie_id").orderBy("user_id")
    users = (ratings.select("movie_id", "user_id").dropna()
             .withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= reviews + 1)
             .groupBy("movie_id").agg(F.collect_list("user_id").alias("users"))
             .filter(F.size("users") == reviews))
    pairs = users.select("movie_id", F.explode(F.flatten(F.transform(
        "users", lambda a: F.transform(F.filter("users", lambda b: a < b),
                                       lambda b: F.struct(a.alias("user_a"),
                                                          b.alias("user_b")))))).alias("p")
    ).select("movie_id", "p.user_a", "p.user_b")
    names = movies.select(F.col("movie_id").alias("name_id"), "name")
    copies = movies.groupBy(F.col("movie_id").alias("copy_id")).agg(
        F.count(F.lit(1)).alias("copies"))
    out = (pairs.join(names, pairs.movie_id == names.name_id, "left")
           .join(copies, pairs.movie_id == copies.copy_id, "left"))
    return out.select(
        "user_a", "user_b", "name",
        F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)).cast("int"))).alias("_c"),
    ).drop("_c")


def count_common_interests(ratings: DataFrame, movies: DataFrame,
                           reviews: int = 10) -> DataFrame:
    """Row count of :func:`common_interests`, as ``pairs``."""
    return common_interests(ratings, movies, reviews).agg(
        F.count(F.lit(1)).alias("pairs"))


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null users per movie (HyperLogLog sketch).

    A sketch of ``2**lg_k`` registers errs by well under 5%, and starts as a
    plain list of hashes, so small groups are exact and cheap.  Sketches
    merge map-side: a hot movie costs one per partition in the shuffle.
    """
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return ratings.groupBy("movie_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("raters"))


def first_genre_group(movies: DataFrame) -> DataFrame:
    """Recode the first listed genre into display groups.

    ``first_genre`` is the text before the first ``|``; exact,
    case-sensitive matching sends the listed genres to their groups and
    everything else, NULL included, to ``other``.
    """
    first = F.substring_index(F.col("genre"), "|", 1)
    group = recode_category(first, GENRE_GROUPS, "other")
    return movies.select("movie_id", first.alias("first_genre"),
                         group.alias("group"))


def unusable_reason() -> F.Column:
    """Why a rating cannot be used; null if it can."""
    return (F.when(F.col("user_id").isNull(), "no user")
            .when(F.col("rating").isNull() | F.isnan("rating"), "no rating"))


def current_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's latest usable rating of each movie, of several at that time
    the highest, with the number of different versions and whether the
    catalogue has the movie."""
    latest = (ratings.filter(unusable_reason().isNull()).groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("timestamp", "rating")).alias("last"),
                   F.countDistinct(F.struct("timestamp", "rating")).alias("versions")))
    known = movies.select("movie_id", F.lit(True).alias("known")).distinct()
    return latest.join(known, "movie_id", "left").select(
        "user_id", "movie_id", "last.rating", "last.timestamp", "versions",
        F.coalesce("known", F.lit(False)).alias("in_catalogue"))
