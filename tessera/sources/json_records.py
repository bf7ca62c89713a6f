"""Nested JSON: a file holding one JSON array of records, or one JSON
object whose fields are record arrays.  Both are read back under a declared
schema with ``multiLine``, since such files are one JSON value each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_json_array(df: DataFrame, path: str, order: list) -> None:
    """Write ``df`` as one file holding a JSON array of objects, in the
    order of ``order``.  One task sorts and writes the lines, which is what
    a single file requires; they spill rather than gather in memory.

    The brackets are lines of their own, and every record but the last in
    order ends with a comma."""
    spark = df.sparkSession
    keys = [(c if isinstance(c, Column) else F.col(c)).alias(f"_k{i}") for i, c in enumerate(order)]
    names = [f"_k{i}" for i in range(len(keys))]
    record = df.select(F.lit(1).alias("_part"), F.to_json(F.struct(*df.columns)).alias("value"), *keys)
    frame = spark.createDataFrame([(0, "["), (2, "]")], "_part int, value string")
    lines = record.unionByName(frame, allowMissingColumns=True).repartition(1)
    one = Window.partitionBy(F.lit(0)).orderBy("_part", *names)
    comma = (F.col("_part") == 1) & (F.lead("_part").over(one) == 1)
    (lines.withColumn("value", F.concat("value", F.when(comma, ",").otherwise("")))
     .sortWithinPartitions("_part", *names).select("value")
     .write.mode("errorifexists").text(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON values that may span lines (arrays or objects)."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON object in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)
