"""Runs of neighbouring readings of one kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbouring runs of equal ``kind`` within ``keys``.

    ``runs`` has ``kind``, ``first_reading_id``, ``started``, ``last_seen``,
    ``readings``, ``lowest`` and ``highest``; so has the result.
    """
    order = Window.partitionBy(*keys).orderBy("started", "first_reading_id")
    turn = (F.lag("kind").over(order).eqNullSafe(F.col("kind"))).cast("int")
    first = F.min(F.struct("started", "first_reading_id"))
    return (runs.withColumn("turn", 1 - turn)
            .withColumn("run", F.sum("turn").over(order))
            .groupBy(*keys, "run", "kind")
            .agg(first.alias("first"), F.max("last_seen").alias("last_seen"),
                 F.sum("readings").alias("readings"), F.min("lowest").alias("lowest"),
                 F.max("highest").alias("highest"))
            .select(*keys, "kind", "first.*", "last_seen", "readings", "lowest", "highest"))


def glucose_episodes(readings: DataFrame, low: float = 70.0, high: float = 180.0) -> DataFrame:
    """One row per longest run of a patient's readings below ``low`` or above
    ``high``; ``ended`` is the time of the reading that follows it.

    Readings without time or value are left out and resends count once.  Runs
    are found month by month and then joined over the borders of months, so a
    patient with very many readings is spread over tasks.
    """
    glucose = F.col("glucose")
    used = (readings.filter(F.col("ts").isNotNull() & glucose.isNotNull() & ~F.isnan("glucose"))
            .select("patient_id", F.date_trunc("month", "ts").alias("month"), "reading_id", "ts", "glucose")
            .repartition("patient_id", "month").dropDuplicates(["patient_id", "month", "reading_id"]))
    single = used.select(
        "patient_id", "month", F.when(glucose < low, "low").when(glucose > high, "high").otherwise("normal").alias("kind"),
        F.col("reading_id").alias("first_reading_id"), F.col("ts").alias("started"), F.col("ts").alias("last_seen"),
        F.lit(1).cast("long").alias("readings"), glucose.alias("lowest"), glucose.alias("highest"))
    runs = merge_runs(merge_runs(single, ["patient_id", "month"]), ["patient_id"])
    order = Window.partitionBy("patient_id").orderBy("started", "first_reading_id")
    return (runs.withColumn("ended", F.lead("started").over(order)).filter("kind != 'normal'")
            .select("patient_id", "first_reading_id", "kind", "started", "last_seen", "ended", "readings",
                    F.when(F.col("kind") == "low", F.col("lowest")).otherwise(F.col("highest")).alias("extreme")))
