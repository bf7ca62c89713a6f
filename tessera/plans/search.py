"""Term and proximity search over the ``overviews`` table and n-gram
ranking over the ``bigrams`` table, with the library's default terms
(death or life; life near about within five tokens; count 50, top 10)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.operators import text as T
from tessera.session import fresh_dir, read_table, work_root
from tessera.sources import delimited as D


def overview_any_term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot summaries containing the token death or the token life."""
    return T.count_matching_any(read_table(spark, data_dir, "overviews"))


def overview_near_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of summaries with life and about at most five tokens apart."""
    return T.match_near(read_table(spark, data_dir, "overviews"))


def overview_far_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of summaries with both terms but never within five tokens."""
    return T.match_far(read_table(spark, data_dir, "overviews"))


def near_match_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating of each movie whose summary has life
    near about; movies without ratings get 0 reviews.  Ratings are aggregated
    first, so a movie with a large share of them is one row when joined."""
    near = T.match_near(read_table(spark, data_dir, "overviews")).distinct()
    stats = R.movie_stats(read_table(spark, data_dir, "ratings"))
    joined = near.join(stats, near.id == stats.movie_id, "left")
    return joined.select(
        near.id, F.coalesce(stats.reviews, F.lit(0)).alias("reviews"),
        stats.avg_rating)


def top_bigrams_by_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bigrams with the most appearances per book (count >= 50)."""
    return T.top_bigrams(read_table(spark, data_dir, "bigrams"))


def bigram_distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years with count >= 50 per bigram, and their row count."""
    return T.distinct_years(read_table(spark, data_dir, "bigrams"))


# DuckDB twin of the tokeniser: ASCII-only lower-casing, then runs of a-z,
# 0-9 and code points from U+0080.
_TOKENS = r"""regexp_extract_all(
    translate(overview, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[a-z0-9\x{80}-\x{10FFFF}]+', 0)"""

OVERVIEW_POSTINGS_SQL = f"""
SELECT id, t.term, CAST(t.pos - 1 AS INTEGER) AS pos
FROM (SELECT id, {_TOKENS} AS toks FROM overviews) d,
     LATERAL (SELECT unnest(toks) AS term, generate_subscripts(toks, 1) AS pos) t
"""

OVERVIEW_ANY_TERM_COUNT_SQL = f"""
SELECT count(*) AS documents FROM overviews
WHERE list_has_any({_TOKENS}, ['death', 'life'])
"""

_ROW_GAPS = f"""
  SELECT rid, id, min(abs(a.p - b.p)) AS gap
  FROM (SELECT rid, id, unnest(list_filter(
          list_transform(toks, lambda t, i: CASE WHEN t = 'life' THEN i END),
          lambda x: x IS NOT NULL)) AS p FROM docs) a
  JOIN (SELECT rid AS rid2, unnest(list_filter(
          list_transform(toks, lambda t, i: CASE WHEN t = 'about' THEN i END),
          lambda x: x IS NOT NULL)) AS p FROM docs) b ON a.rid = b.rid2
  GROUP BY rid, id
"""

_DOCS = f"docs AS (SELECT row_number() OVER () AS rid, id, {_TOKENS} AS toks FROM overviews)"

OVERVIEW_NEAR_IDS_SQL = f"""
WITH {_DOCS}, g AS ({_ROW_GAPS})
SELECT id FROM g WHERE gap BETWEEN 1 AND 6
"""

OVERVIEW_FAR_IDS_SQL = f"""
WITH {_DOCS}, g AS ({_ROW_GAPS})
SELECT id FROM g WHERE gap BETWEEN 1 AND 1000000
  AND id NOT IN (SELECT id FROM g WHERE gap BETWEEN 1 AND 6)
"""

NEAR_MATCH_MOVIE_RATINGS_SQL = f"""
WITH {_DOCS}, g AS ({_ROW_GAPS}),
near AS (SELECT DISTINCT id FROM g WHERE gap BETWEEN 1 AND 6)
SELECT near.id, CAST(coalesce(s.reviews, 0) AS BIGINT) AS reviews, s.avg_rating
FROM near LEFT JOIN (SELECT movie_id, count(user_id) AS reviews, avg(rating) AS avg_rating
                     FROM ratings GROUP BY movie_id) s ON near.id = s.movie_id
"""

TOP_BIGRAMS_BY_APPEARANCE_SQL = """
SELECT bigram,
       CASE WHEN sum(books) = 0 THEN NULL
            ELSE CAST(sum(count) AS DOUBLE) / CAST(sum(books) AS DOUBLE) END AS avg_appear
FROM bigrams WHERE count >= 50 GROUP BY bigram
ORDER BY avg_appear DESC NULLS LAST, bigram ASC LIMIT 10
"""

BIGRAM_DISTINCT_YEARS_SQL = """
SELECT bigram, list_sort(list_distinct(list(year))) AS years, count(*) AS year_rows
FROM bigrams WHERE count >= 50 GROUP BY bigram
"""


def write_postings(postings: DataFrame, path: str) -> None:
    """Save postings as Parquet sorted by term.  Sorting on
    ``(term, id, pos)`` lets the range partitioner split a very frequent
    term across tasks while the files stay in term order."""
    postings.orderBy("term", "id", "pos").write.mode("errorifexists").parquet(path)


def overview_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every summary into ``(id, term, pos)``, save it sorted by
    term, and return the saved table."""
    path = fresh_dir(spark, "postings")
    write_postings(T.term_positions(read_table(spark, data_dir, "overviews")), path)
    return spark.read.parquet(path)


BIGRAM_SCHEMA = "bigram string, year string, count int, books int"


def read_bigram_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every tab-separated bigram file matched by ``pattern`` as one table;
    unparsable fields become NULL and quotes are ordinary characters."""
    return D.scan_glob(spark, pattern, BIGRAM_SCHEMA, "\t")


def top_bigrams_from_files(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    """Read yearly bigram files, rank bigrams by appearances per book, and
    write the top ten as tab-separated text; returns the written rows."""
    D.sink_tsv(T.top_bigrams(read_bigram_files(spark, pattern)), out_dir)
    return D.scan_glob(spark, out_dir, "bigram string, avg_appear double", "\t")


def overview_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries that mention death or life, best match first."""
    return T.rank_matches(read_table(spark, data_dir, "overviews"))


def overview_bigram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams of all summaries by year, save them as the
    tab-separated text that the bigram jobs read, and return what it holds."""
    path = fresh_dir(spark, "yearly-bigrams")
    D.sink_tsv(T.yearly_bigrams(read_table(spark, data_dir, "overviews")), path)
    return D.scan_glob(spark, path, "bigram string, year string, count long, books long", "\t")


OVERVIEW_SEARCH_RANKING_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (id) id, name, {_TOKENS} AS toks FROM overviews),
counts AS (SELECT id, name, len(toks) AS n,
                  len(list_filter(toks, lambda t: t = 'death')) AS f1,
                  len(list_filter(toks, lambda t: t = 'life')) AS f2
           FROM docs WHERE len(toks) > 0),
totals AS (SELECT count(*) AS total, avg(n) AS mean, count(*) FILTER (f1 > 0) AS d1,
                  count(*) FILTER (f2 > 0) AS d2 FROM counts)
SELECT id, name,
       ln(1 + (total - d1 + 0.5) / (d1 + 0.5)) * f1 * 2.2 / (f1 + 1.2 * (0.25 + 0.75 * n / mean))
     + ln(1 + (total - d2 + 0.5) / (d2 + 0.5)) * f2 * 2.2 / (f2 + 1.2 * (0.25 + 0.75 * n / mean)) AS score
FROM counts, totals WHERE f1 + f2 > 0
ORDER BY score DESC, id
"""

OVERVIEW_BIGRAM_TABLE_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (id) id, year, {_TOKENS} AS toks FROM overviews
              WHERE year IS NOT NULL AND overview IS NOT NULL),
pairs AS (SELECT id, year, toks[i] || ' ' || toks[i + 1] AS bigram
          FROM docs, LATERAL (SELECT unnest(generate_series(1, len(toks) - 1)) AS i) t)
SELECT bigram, CAST(year AS VARCHAR) AS year, count(*) AS count, count(DISTINCT id) AS books
FROM pairs GROUP BY bigram, year
"""


def bigram_year_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bigram's share of each year's text, also smoothed over years."""
    return T.year_shares(read_table(spark, data_dir, "bigrams"))


BIGRAM_YEAR_SHARES_SQL = """
WITH totals AS (SELECT year, CAST(year AS INTEGER) AS y, sum(count) AS total FROM bigrams GROUP BY year),
uses AS (SELECT bigram, b.year, y, CAST(sum(count) AS BIGINT) AS occurrences, sum(count) / any_value(total) AS share
         FROM bigrams b JOIN totals USING (year) GROUP BY bigram, b.year, y)
SELECT bigram, year, occurrences, share,
       sum(share) OVER (PARTITION BY bigram ORDER BY y RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
       / (SELECT count(*) FROM totals t WHERE t.y BETWEEN uses.y - 3 AND uses.y + 3) AS smoothed
FROM uses
"""
