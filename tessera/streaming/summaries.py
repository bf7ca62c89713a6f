"""Streaming summaries kept current as rows arrive.

Both jobs read files as a stream in arrival order and aggregate with Spark's
state store (no watermark: a late row is counted in its own group, never
dropped; the state is one row per group, bounded by the number of movies
or grid cells).  Every micro-batch writes the whole summary into a folder of
its own, and readers take the newest folder with Spark's success marker, so a
batch that failed half-way or ran twice changes nothing.  Older summaries are
left for their owner to remove.  Progress lives in a checkpoint folder: a
stopped job restarted on the same folder resumes where it left off.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reports import utc_hour, value_bin
from tessera.session import filesystem

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, timestamp bigint"
READINGS_SCHEMA = "reading_id bigint, patient_id bigint, ts timestamp, glucose double"


def _run(summary: DataFrame, table: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table.rstrip('/')}/{batch_id:012d}-{uuid.uuid4().hex}")

    query = (summary.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def newest(spark: SparkSession, table: str) -> DataFrame:
    """The summary written by the latest finished batch."""
    fs, root = filesystem(table)
    found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    for folder in sorted((f.base_name for f in found), reverse=True):
        if fs.get_file_info(f"{root}/{folder}/_SUCCESS").type == pafs.FileType.File:
            return spark.read.parquet(f"{table.rstrip('/')}/{folder}")
    raise FileNotFoundError(f"{table} holds no finished summary yet")


def _source(spark: SparkSession, path: str, schema: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def update_rating_summary(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_trigger: int = 1) -> None:
    """Process every ratings file that has arrived under ``source`` and not
    been processed yet, updating per-movie counts in ``table``."""
    ratings = _source(spark, source, RATINGS_SCHEMA, files_per_trigger)
    _run(ratings.groupBy("movie_id").agg(
        F.count("user_id").alias("reviews"), F.count("rating").alias("rating_rows"),
        F.avg("rating").alias("avg_rating")), table, checkpoint)


def rating_summary(spark: SparkSession, table: str) -> DataFrame:
    """``(movie_id, reviews, rating_rows, avg_rating)`` as of the last batch."""
    return newest(spark, table)


def update_glucose_grid(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_trigger: int = 1) -> None:
    """Process newly arrived readings files, updating the hourly grid."""
    readings = _source(spark, source, READINGS_SCHEMA, files_per_trigger)
    used = readings.filter(F.col("ts").isNotNull() & F.col("glucose").isNotNull())
    _run(used.groupBy(value_bin(F.col("glucose")).alias("bin"), utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings")), table, checkpoint)


def glucose_grid(spark: SparkSession, table: str) -> DataFrame:
    """``(bin, hour, readings)`` for every cell seen so far."""
    return newest(spark, table)
