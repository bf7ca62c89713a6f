"""Report-table operators: binned grids, shares of totals, band rankings,
running offsets and normalisation.  Aggregates are computed once and the
small results are shaped afterwards; no operator sorts unaggregated data in
a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import round_half_up
from tessera.session import work_root

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Day names indexed by weekday number, Monday = 0.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
             "Saturday", "Sunday"]


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week of a timestamp in UTC, Monday = 0 .. Sunday = 6
    (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / MICROS_PER_DAY)
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def value_bin(value: Column, step: float = 10.0) -> Column:
    """Lower edge of the ``step``-wide bin holding ``value``, as a double."""
    return (F.floor(value / F.lit(step)) * F.lit(step)).cast("double")


def zero_filled_grid(counts: DataFrame, slot: str, slots: int,
                     step: float = 10.0) -> DataFrame:
    """Every ``(bin, slot)`` from the smallest to the largest bin present, in
    steps of ``step``, and every slot ``0..slots-1``; missing cells are 0.

    The counts (one row per non-empty cell) are materialised once; the cell
    list is generated by ``spark.range`` from their two bin extremes, so
    even a wide value range is produced in parallel."""
    spark = counts.sparkSession
    work_root(spark)
    counts = counts.checkpoint(eager=True)
    ext = counts.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi")).first()
    if ext.lo is None:
        return counts.limit(0)
    n_bins = int(round((ext.hi - ext.lo) / step)) + 1
    cells = spark.range(0, n_bins * slots).select(
        (F.lit(float(ext.lo)) + F.floor(F.col("id") / slots) * F.lit(step)).alias("bin"),
        F.pmod(F.col("id"), F.lit(slots)).cast("int").alias(slot))
    return cells.join(counts, ["bin", slot], "left").select(
        "bin", slot, F.coalesce("readings", F.lit(0)).alias("readings"))


def grid_arrays(grid: DataFrame, slot: str) -> DataFrame:
    """One ``(key, values)`` row per bin; ``values[i]`` is the count of slot
    ``i`` as a double.  Each bin gathers a fixed number of slots."""
    per_bin = grid.groupBy("bin").agg(
        F.sort_array(F.collect_list(F.struct(F.col(slot), F.col("readings")))).alias("cells"))
    return per_bin.select(
        F.col("bin").alias("key"),
        F.transform("cells", lambda c: c["readings"].cast("double")).alias("values"))


def explode_positions(df: DataFrame, key: str = "key", values: str = "values",
                      pos_name: str = "hour") -> DataFrame:
    """One ``(key, pos, value)`` row per array element, positions 0-based;
    NULL arrays give no rows."""
    return df.select(F.col(key), F.posexplode(values).alias(pos_name, "value")).select(
        key, F.col(pos_name).cast("int").alias(pos_name), "value")


def day_label(pos: Column) -> Column:
    """Monday-first day name of a position; positions from 6 on are Sunday."""
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.element_at(names, F.least(pos, F.lit(6)) + 1)


def array_extent(df: DataFrame, values: str = "values", min_seed: float = 300.0,
                 max_seed: float = 0.0) -> DataFrame:
    """Seeded extent over every array element: ``min_value <= min_seed`` and
    ``max_value >= max_seed``; NULL elements are ignored."""
    return df.agg(
        F.least(F.min(F.array_min(values)), F.lit(min_seed)).alias("min_value"),
        F.greatest(F.max(F.array_max(values)), F.lit(max_seed)).alias("max_value"))


def percent_of(value: Column, total: Column, digits: int = 2) -> Column:
    """``value * 100 / total`` (that order), rounded half up; NULL for a
    zero or NULL total."""
    return round_half_up(F.try_divide(value.cast("double") * F.lit(100.0),
                                      total.cast("double")), digits)


def fraction_percent(value: Column, total: Column, digits: int = 2) -> Column:
    """``(value / total) * 100`` (that order), rounded half up."""
    return round_half_up(F.try_divide(value.cast("double"), total.cast("double"))
                         * F.lit(100.0), digits)


def running_offset(df: DataFrame, key: str, order: str, size: str,
                   gap: float = 30.0, name: str = "offset") -> DataFrame:
    """Running total of ``size + previous size + gap`` within each key,
    where the size before the first row is 0."""
    w = Window.partitionBy(key).orderBy(order)
    step = F.col(size) + F.lag(size, 1, 0.0).over(w) + F.lit(gap)
    return df.withColumn("_step", step).withColumn(
        name, F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_step")


def normalize_by_max(df: DataFrame, key: str | None, measures: dict) -> DataFrame:
    """``measure / max(measure within key)`` for each ``{column: name}``;
    NULL when the value or the maximum is NULL or 0.  Without a key the
    maximum is that of all rows, read by one small aggregate first."""
    if key is None:
        top = df.agg(*[F.max(c).alias(c) for c in measures]).first()
        return df.withColumns({name: F.try_divide(F.col(c).cast("double"), F.lit(top[c]).cast("double"))
                               for c, name in measures.items()})
    w = Window.partitionBy(key)
    out = df
    for col, name in measures.items():
        out = out.withColumn(name, F.try_divide(F.col(col).cast("double"),
                                                F.max(col).over(w).cast("double")))
    return out


def top_per_group(df: DataFrame, key: str, order: list, n: int,
                  rank: str = "rank") -> DataFrame:
    """At most ``n`` rows per key, ranked 1.. by ``order``.  Spark applies
    the rank limit on each partition before the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
