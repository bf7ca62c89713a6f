"""Jobs that follow users, patients, accounts and words: whole tables against
SQL, and small rows made up for the tests."""

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.operators.episodes import glucose_episodes
from tessera.operators.graph import clustering
from tessera.operators.text import year_shares
from tessera.plans import follows, glucose, ratings, search
from tessera.session import fresh_dir
from tests.oracle import assert_same, duck

JOBS = [(follows.account_clustering, follows.ACCOUNT_CLUSTERING_SQL),
        (glucose.glucose_episodes, glucose.GLUCOSE_EPISODES_SQL),
        (ratings.current_ratings, ratings.CURRENT_RATINGS_SQL),
        (search.bigram_year_shares, search.BIGRAM_YEAR_SHARES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, job, sql, folder):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path, sql))


def test_episodes_cross_months_and_end_at_normal_readings(spark):
    rows = [(1, 1, "2021-01-31 23:00:00", 60.0), (2, 1, "2021-02-01 01:00:00", 50.0), (2, 1, "2021-02-01 01:00:00", 50.0),
            (3, 1, "2021-02-01 02:00:00", 70.0), (4, 1, "2021-02-01 03:00:00", 181.0), (5, 1, None, 20.0),
            (6, 1, "2021-02-01 02:30:00", float("nan")), (7, 2, "2021-02-01 00:00:00", 180.0)]
    readings = spark.createDataFrame(rows, "reading_id long, patient_id long, ts string, glucose double")
    got = glucose_episodes(readings.withColumn("ts", F.to_timestamp("ts"))).orderBy("first_reading_id").collect()
    assert [(r.first_reading_id, r.kind, r.readings, r.extreme, str(r.ended)[11:13]) for r in got] == [
        (1, "low", 2, 50.0, "02"), (4, "high", 1, 181.0, "")]


def test_clustering_of_a_square_with_one_diagonal(spark):
    edges = [(1, 2), (2, 1), (2, 3), (3, 4), (4, 1), (1, 3), (1, 3), (5, 5), (6, 1)]
    got = {r.account: (r.contacts, r.triangles, r.clustering)
           for r in clustering(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {1: (4, 2, 2 / 6), 2: (2, 1, 1.0), 3: (3, 2, 2 / 3), 4: (2, 1, 1.0), 5: (0, 0, None), 6: (1, 0, None)}


def test_clustering_around_a_hub_sends_only_later_contacts(spark):
    rng = random.Random(3)
    edges = [(0, i) for i in range(60)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(400)]
    edges += edges[:30] + [(None, 4), (70, None), (71, 71)]
    near = {node: set() for edge in edges for node in edge}
    for a, b in edges:
        if None not in (a, b) and a != b:
            near[a].add(b)
            near[b].add(a)
    want = {a: (len(bs), sum(c in near[b] for b, c in combinations(bs, 2))) for a, bs in near.items()}
    found = clustering(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.account: (r.contacts, r.triangles) for r in found.collect()} == want
    assert "slice(near" in found._jdf.queryExecution().executedPlan().toString()


def test_smoothed_shares_skip_years_without_text(spark):
    rows = [("a b", "1900", 1, 1), ("c d", "1900", 3, 1), ("c d", "1902", 5, 1), ("a b", "1950", 2, 1)]
    got = {(r.bigram, r.year): (r.share, r.smoothed) for r in year_shares(
        spark.createDataFrame(rows, "bigram string, year string, count int, books int")).collect()}
    assert got == {("a b", "1900"): (0.25, 0.125), ("c d", "1900"): (0.75, 0.875), ("c d", "1902"): (1, 0.875),
                   ("a b", "1950"): (1, 1)}


def test_unusable_ratings_are_set_aside(spark):
    rows = [(1, 7, 3.0, 10), (1, 7, 4.0, 10), (1, 7, 4.0, 10), (1, 7, 5.0, 9), (None, 7, None, 1), (None, 7, 2.0, 1),
            (2, 7, float("nan"), 1), (2, 8, 1.0, 1)]
    given = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    folder = fresh_dir(spark, "ratings-test")
    report = ratings.load_current_ratings(given, spark.createDataFrame([(7,), (7,)], "movie_id long"), folder)
    assert report == {"read": 8, "kept": 2, "merged": 3, "set_aside": 3}
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/ratings").collect())) == [
        (1, 7, 4.0, 10, 3, True), (2, 8, 1.0, 1, 1, False)]
    aside = spark.read.parquet(f"{folder}/quarantine")
    assert sorted(r.reason for r in aside.collect()) == ["no rating", "no user", "no user"]
