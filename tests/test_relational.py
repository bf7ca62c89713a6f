import pytest
from pyspark.sql import functions as F

from tessera.operators import relational as RL


def test_split_fields_by_position(spark):
    df = spark.createDataFrame([("a\tb\t3",), ("c\td",)], "value string")
    rows = [tuple(r) for r in RL.split_fields(df, "value", "\t", ["src", "dst", "w"],
                                              ["string", "string", "int"]).collect()]
    assert rows == [("a", "b", 3), ("c", "d", None)]


def test_recode_sends_rest_to_default(spark):
    df = spark.createDataFrame([("setosa",), ("virginica",), ("Setosa",), (None,)], "s string")
    got = [r.c for r in df.select(RL.recode_category(
        F.col("s"), {"setosa": "A", "virginica": "B"}, "other").alias("c")).collect()]
    assert got == ["A", "B", "other", "other"]


def test_chunks_of_five_in_order(spark):
    df = spark.range(23).select((F.col("id") * 7 % 23).alias("k"))
    rows = RL.chunk_by_position(df.repartition(4), ["k"], 5).collect()
    assert sorted((r.k, r.chunk) for r in rows) == [(k, k // 5) for k in range(23)]


def test_cast_numeric_strict_and_lenient(spark):
    df = spark.createDataFrame([("1.5", "x"), ("bad", "y")], "v string, t string")
    assert [r.v for r in RL.cast_numeric(df, {"v": "double"}, strict=False).collect()] == [1.5, None]
    with pytest.raises(Exception):
        RL.cast_numeric(df, {"v": "double"}).collect()
