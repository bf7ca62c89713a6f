"""Dense global row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned by the order key and sorted
within partitions, materialised once (a reliable checkpoint, so retries see
the same rows), numbered inside each partition, and shifted by the row
counts of the partitions before them.  One count per partition reaches the
driver and goes back as a small broadcast table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_root


def dense_index(df: DataFrame, order: list, name: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order of the ``order`` columns.
    Rows that tie on the whole key are numbered in an arbitrary order."""
    return dense_index_with_count(df, order, name, partitions)[0]


def dense_index_with_count(df: DataFrame, order: list, name: str = "index",
                           partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`dense_index` and the total row count it found on the way."""
    spark = df.sparkSession
    work_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c if isinstance(c, Column) else F.col(c) for c in order]
    ranged = (df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted(ranged.groupBy("_pid").count().collect())
    starts = accumulate((r["count"] for r in counts), initial=0)
    offsets = spark.createDataFrame([(r["_pid"], s) for r, s in zip(counts, starts)],
                                    "_pid int, _start long")
    first_mono = F.shiftleft(F.col("_pid").cast("long"), 33)
    index = F.col("_start") + F.col("_mono") - first_mono
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, index)
    return out.drop("_pid", "_mono", "_start"), sum(r["count"] for r in counts)


def file_order_index(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows of a file scan 0..n-1 in file order: by file path,
    then by position in the file.  Call it directly on the scan."""
    tagged = df.select(
        "*",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return dense_index(tagged, ["_file", "_block", "_seq"], name).drop(
        "_file", "_block", "_seq")
