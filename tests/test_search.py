import pytest

from tessera.operators import text as T
from tessera.plans import search as P
from tests.oracle import assert_same, duck

CASES = [
    (P.overview_any_term_count, P.OVERVIEW_ANY_TERM_COUNT_SQL, False),
    (P.overview_near_ids, P.OVERVIEW_NEAR_IDS_SQL, False),
    (P.overview_far_ids, P.OVERVIEW_FAR_IDS_SQL, False),
    (P.near_match_movie_ratings, P.NEAR_MATCH_MOVIE_RATINGS_SQL, False),
    (P.top_bigrams_by_appearance, P.TOP_BIGRAMS_BY_APPEARANCE_SQL, True),
    (P.bigram_distinct_years, P.BIGRAM_DISTINCT_YEARS_SQL, False),
    (P.overview_bigram_table, P.OVERVIEW_BIGRAM_TABLE_SQL, False),
    (P.overview_search_ranking, P.OVERVIEW_SEARCH_RANKING_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES)
def test_search_jobs_match_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), duck(sf001, sql), ordered=ordered)


def test_postings_match_sql(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/overviews.parquet")
    assert_same(T.term_positions(docs), duck(sf001, P.OVERVIEW_POSTINGS_SQL))


DOCS = [
    (1, "Life is about it"),
    (2, "about a b c d e life"),
    (3, "life a b c d e f about"),
    (4, "DEATH, lifelike"),
    (5, "life's a b c d e f about life"),
    (6, "nothing about lifetimes"),
    (7, None),
    (8, ""),
    # A full-width blank is a token character, so this holds no "life".
    (9, "\tLIFE　about"),
    (10, "LIFE\ta b c d e f\nabout"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "id long, overview string")


def test_term_and_proximity_cases(spark):
    docs = _docs(spark)
    assert T.count_matching_any(docs).first().documents == 6
    assert sorted(r.id for r in T.match_near(docs).collect()) == [1, 2, 5]
    assert sorted(r.id for r in T.match_far(docs).collect()) == [3, 10]


def test_far_excludes_by_id_and_null_empties(spark):
    docs = spark.createDataFrame(
        [(1, "life about"), (1, "life a b c d e f g about"), (2, "life a b c d e f g about")],
        "id long, overview string")
    assert [r.id for r in T.match_far(docs).collect()] == [2]
    with_null = docs.unionByName(spark.createDataFrame(
        [(None, "about life")], "id long, overview string"))
    assert T.match_far(with_null).count() == 0


def test_tokens_fold_ascii_only(spark):
    docs = spark.createDataFrame(
        [(1, "Ünïcode LIFE's déjà-vu ıİ")], "id long, overview string")
    terms = [r.term for r in T.term_positions(docs).orderBy("pos").collect()]
    assert terms == ["Ünïcode", "life", "s", "déjà", "vu", "ıİ"]


def test_bigram_ratio_of_sums(spark):
    rows = [("a b", "2000", 50, 1), ("a b", "2001", 150, 9), ("a b", "2002", 49, 1),
            ("c d", "2000", 60, 3), ("e f", "2000", 70, 0)]
    df = spark.createDataFrame(rows, "bigram string, year string, count int, books int")
    got = [tuple(r) for r in T.top_bigrams(df).collect()]
    assert got == [("a b", 20.0), ("c d", 20.0), ("e f", None)]
    years = {r.bigram: (r.years, r.year_rows) for r in T.distinct_years(df).collect()}
    assert years["a b"] == (["2000", "2001"], 2)


def test_near_match_tokenises_each_text_once(spark):
    docs = spark.createDataFrame([(1, "life about")], "id long, overview string")
    plan = T.match_near(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_bigrams_count_copies_once_and_overlaps_each_time(spark):
    docs = spark.createDataFrame(
        [(1, 1999, "A a, a"), (1, 1999, "A a, a"), (2, 1999, "a A b"), (3, None, "a a"),
         (4, 1999, None), (5, 2000, "alone"), (6, 2000, "")], "id long, year long, overview string")
    got = {(r.bigram, r.year): (r["count"], r.books) for r in T.yearly_bigrams(docs).collect()}
    assert got == {("a a", "1999"): (3, 2), ("a b", "1999"): (1, 1)}


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(1, "x", None), (2, "y", "lifelike")], "id long, name string, overview string")
    assert T.rank_matches(docs).count() == 0 and T.rank_matches(docs.limit(0)).count() == 0
