import pytest
from pyspark.sql import functions as F

from tessera.operators import reports as RP
from tessera.plans import revenue as RV
from tests.oracle import assert_same, duck


def test_running_offset_and_shares(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, 5.0)],
                               "band string, rank int, size double")
    got = [r.offset for r in RP.running_offset(df, "band", "rank", "size").orderBy("rank").collect()]
    assert got == [40.0, 100.0, 155.0]
    pq = spark.createDataFrame([("p", (1, 1, 1, 0))],
                               "product string, freq struct<Q1:bigint,Q2:bigint,Q3:bigint,Q4:bigint>")
    shares = {r.quarter: r.share for r in RV.product_quarter_shares(pq).collect()}
    assert shares == {"Q1": 33.33, "Q2": 33.33, "Q3": 33.33, "Q4": 0.0}
    labels = {r.quarter: r.label for r in RV.quarter_share_of_total(pq).collect()}
    assert labels == {"Q1": "33.33%", "Q2": "33.33%", "Q3": "33.33%", "Q4": "0%"}


def test_array_extent_seeds_and_weekday_labels(spark):
    df = spark.createDataFrame([(1.0, [310.0, 400.0, None])], "key double, values array<double>")
    assert tuple(RP.array_extent(df).first()) == (300.0, 400.0)
    labels = spark.range(8).select(RP.day_label(F.col("id").cast("int")).alias("d")).collect()
    assert [r.d for r in labels][-3:] == ["Saturday", "Sunday", "Sunday"]


def test_oracle_compares_timestamps_across_engines(spark, sf001):
    df = spark.read.parquet(f"{sf001}/readings.parquet").select("reading_id", "ts")
    assert_same(df, duck(sf001, "SELECT reading_id, ts FROM readings"))
