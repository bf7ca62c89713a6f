"""Glucose heatmap tables over the ``readings`` table: reading counts per
10 mg/dL bin and hour of day (or weekday), zero-filled, and the per-bin
array files the heatmaps load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import episodes
from tessera.operators import reports as RP
from tessera.operators.relational import chunk_by_position
from tessera.session import fresh_dir, read_table
from tessera.sources.json_records import read_json, write_json_array

STEP = 10.0
ARRAY_SCHEMA = "key double, values array<double>"


def used_readings(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp and a value; resends count again."""
    return readings.filter(F.col("ts").isNotNull() & F.col("glucose").isNotNull())


def hourly_counts(readings: DataFrame) -> DataFrame:
    return used_readings(readings).groupBy(
        RP.value_bin(F.col("glucose"), STEP).alias("bin"),
        RP.utc_hour(F.col("ts")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("readings"))


def hourly_grid(readings: DataFrame) -> DataFrame:
    """``(bin, hour, readings)`` for every bin and hour, zeros included."""
    return RP.zero_filled_grid(hourly_counts(readings), "hour", 24, STEP)


def weekday_grid(readings: DataFrame) -> DataFrame:
    """``(bin, weekday, day, readings)``, Monday = 0, zeros included."""
    counts = used_readings(readings).groupBy(
        RP.value_bin(F.col("glucose"), STEP).alias("bin"),
        RP.utc_weekday(F.col("ts")).alias("weekday"),
    ).agg(F.count(F.lit(1)).alias("readings"))
    grid = RP.zero_filled_grid(counts, "weekday", 7, STEP)
    return grid.select("bin", "weekday", RP.day_label(F.col("weekday")).alias("day"),
                       "readings")


def glucose_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per value bin and hour of day, zero-filled."""
    return hourly_grid(read_table(spark, data_dir, "readings"))


def glucose_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per value bin and weekday, zero-filled."""
    return weekday_grid(read_table(spark, data_dir, "readings"))


def _arrays_roundtrip(spark: SparkSession, grid: DataFrame, slot: str,
                      label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    write_json_array(RP.grid_arrays(grid, slot), path, ["key"])
    return read_json(spark, path, ARRAY_SCHEMA)


def glucose_hourly_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bin arrays of 24 hourly counts, written as one JSON array file
    and read back under the declared schema."""
    return _arrays_roundtrip(spark, glucose_hourly_grid(spark, data_dir), "hour",
                             "hourly-arrays")


def glucose_weekday_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bin arrays of 7 weekday counts, Monday first, as one JSON array
    file read back under the declared schema."""
    return _arrays_roundtrip(spark, glucose_weekday_grid(spark, data_dir), "weekday",
                             "weekday-arrays")


def glucose_hourly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly arrays flattened back to one cell per bin and hour."""
    return RP.explode_positions(glucose_hourly_arrays(spark, data_dir))


def glucose_weekday_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday arrays flattened to one cell per bin and weekday, each
    labelled with its Monday-first day name (positions from 6 on are
    Sunday)."""
    cells = RP.explode_positions(glucose_weekday_arrays(spark, data_dir), pos_name="weekday")
    return cells.select("key", "weekday", RP.day_label(F.col("weekday")).alias("day"), "value")


def glucose_array_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-scale extent over the hourly arrays, seeded with 300 and 0."""
    return RP.array_extent(glucose_hourly_arrays(spark, data_dir))


_COUNTS = """
  SELECT floor(glucose / 10) * 10 AS bin, {slot} AS {name}, count(*) AS readings
  FROM readings WHERE ts IS NOT NULL AND glucose IS NOT NULL GROUP BY 1, 2
"""

_HOUR = "CAST(hour(timezone('UTC', ts)) AS INTEGER)"
_WEEKDAY = "CAST((isodow(timezone('UTC', ts)) - 1) AS INTEGER)"


def _grid_sql(slot_expr: str, name: str, slots: int) -> str:
    return f"""
WITH c AS ({_COUNTS.format(slot=slot_expr, name=name)}),
e AS (SELECT min(bin) AS lo, max(bin) AS hi FROM c),
cells AS (SELECT CAST(e.lo + 10 * b.range AS DOUBLE) AS bin, CAST(s.range AS INTEGER) AS {name}
          FROM e, range(CAST((e.hi - e.lo) / 10 AS BIGINT) + 1) b, range({slots}) s)
SELECT cells.bin, cells.{name}, CAST(coalesce(c.readings, 0) AS BIGINT) AS readings
FROM cells LEFT JOIN c ON c.bin = cells.bin AND c.{name} = cells.{name}
"""


GLUCOSE_HOURLY_GRID_SQL = _grid_sql(_HOUR, "hour", 24)

GLUCOSE_WEEKDAY_GRID_SQL = f"""
SELECT bin, weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday + 1] AS day,
       readings
FROM ({_grid_sql(_WEEKDAY, 'weekday', 7)})
"""

GLUCOSE_HOURLY_ARRAYS_SQL = f"""
SELECT bin AS key, list(CAST(readings AS DOUBLE) ORDER BY hour) AS "values"
FROM ({GLUCOSE_HOURLY_GRID_SQL}) GROUP BY bin
"""

GLUCOSE_WEEKDAY_ARRAYS_SQL = f"""
SELECT bin AS key, list(CAST(readings AS DOUBLE) ORDER BY weekday) AS "values"
FROM ({_grid_sql(_WEEKDAY, 'weekday', 7)}) GROUP BY bin
"""

GLUCOSE_HOURLY_CELLS_SQL = f"""
SELECT bin AS key, hour, CAST(readings AS DOUBLE) AS value FROM ({GLUCOSE_HOURLY_GRID_SQL})
"""

GLUCOSE_WEEKDAY_CELLS_SQL = f"""
SELECT bin AS key, weekday, day, CAST(readings AS DOUBLE) AS value
FROM ({GLUCOSE_WEEKDAY_GRID_SQL})
"""

GLUCOSE_ARRAY_EXTENT_SQL = f"""
SELECT least(min(CAST(readings AS DOUBLE)), 300.0) AS min_value,
       greatest(max(CAST(readings AS DOUBLE)), 0.0) AS max_value
FROM ({GLUCOSE_HOURLY_GRID_SQL})
"""

GLUCOSE_GRID_STREAM_SQL = f"""
SELECT bin, hour, readings FROM ({GLUCOSE_HOURLY_GRID_SQL}) WHERE readings > 0
"""


def reading_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a timestamp, numbered 0.. in time order (ties by
    reading id) and grouped into runs of five consecutive readings, the
    groups of a grouped bar chart.  Numbering uses the global index, not a
    single-partition window."""
    rows = read_table(spark, data_dir, "readings").filter(F.col("ts").isNotNull()).select(
        "reading_id", "ts", "glucose")
    numbered = chunk_by_position(rows, ["ts", "reading_id"], 5, "chunk", "position")
    return numbered.select("reading_id", "glucose", "position", "chunk")


READING_CHUNKS_SQL = """
SELECT reading_id, glucose, position, CAST(floor(position / 5) AS BIGINT) AS chunk
FROM (SELECT reading_id, glucose,
             CAST(row_number() OVER (ORDER BY ts, reading_id) - 1 AS BIGINT) AS position
      FROM readings WHERE ts IS NOT NULL)
"""


def glucose_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's episodes of low or high blood glucose."""
    return episodes.glucose_episodes(read_table(spark, data_dir, "readings"))


GLUCOSE_EPISODES_SQL = """
WITH used AS (
  SELECT DISTINCT patient_id, reading_id, ts, glucose,
         CASE WHEN glucose < 70 THEN 'low' WHEN glucose > 180 THEN 'high' ELSE 'normal' END AS kind
  FROM readings WHERE ts IS NOT NULL AND glucose IS NOT NULL AND NOT isnan(glucose)),
placed AS (
  SELECT *, lead(ts) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY patient_id, kind ORDER BY ts, reading_id) AS run
  FROM used WINDOW w AS (PARTITION BY patient_id ORDER BY ts, reading_id))
SELECT patient_id, arg_min(reading_id, (ts, reading_id)) AS first_reading_id, kind, min(ts) AS started,
       max(ts) AS last_seen, (max((ts, reading_id, next_ts)))[3] AS ended, count(*) AS readings,
       CASE kind WHEN 'low' THEN min(glucose) ELSE max(glucose) END AS extreme
FROM placed WHERE kind != 'normal' GROUP BY patient_id, kind, run
"""
