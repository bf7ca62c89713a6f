"""Revenue report tables over ``product_quarters`` (``product``, ``freq``
struct of quarterly amounts Q1..Q4): yearly totals with dollar labels,
quarter totals and percentage shares rounded half up to two decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import trim_decimal_label
from tessera.operators import reports as RP
from tessera.session import read_table

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_quarters")


def year_totals(pq: DataFrame) -> DataFrame:
    """``(product, total, label)``: the four quarters added in 64 bits (NULL
    if the struct or any quarter is NULL) and ``'$'`` + total."""
    total = sum((F.col(f"freq.{q}").cast("long") for q in QUARTERS[1:]),
                F.col("freq.Q1").cast("long"))
    return pq.select("product", total.alias("total")).withColumn(
        "label", F.concat(F.lit("$"), F.col("total").cast("string")))


def quarter_totals(pq: DataFrame) -> DataFrame:
    """``(quarter, amount)``: each quarter summed over all products, NULLs
    and NULL structs skipped.  One aggregate pass, then four rows."""
    sums = pq.agg(*[F.sum(F.col(f"freq.{q}").cast("long")).alias(q) for q in QUARTERS])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.col(q).alias("amount")) for q in QUARTERS])))


def quarter_share_of_total(pq: DataFrame) -> DataFrame:
    """Each quarter as a percentage of the grand total, with a label such as
    ``33.33%`` or ``25%``.  The window spans the four aggregated rows."""
    totals = quarter_totals(pq)
    grand = F.sum("amount").over(Window.partitionBy())
    share = RP.percent_of(F.col("amount"), grand)
    return totals.withColumn("share", share).withColumn(
        "label", trim_decimal_label(F.col("share"), "%"))


def product_quarter_shares(pq: DataFrame) -> DataFrame:
    """``(product, quarter, value, share)`` for products with quarter data:
    each quarter's share of the product's own total.  The product total
    comes from the same row, so no shuffle is needed."""
    present = pq.filter(F.col("freq").isNotNull())
    total = sum((F.coalesce(F.col(f"freq.{q}").cast("long"), F.lit(0)) for q in QUARTERS[1:]),
                F.coalesce(F.col("freq.Q1").cast("long"), F.lit(0)))
    rows = present.select("product", total.alias("_total"), F.inline(F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.col(f"freq.{q}").cast("long").alias("value"))
        for q in QUARTERS])))
    return rows.select("product", "quarter", "value",
                       RP.fraction_percent(F.col("value"), F.col("_total")).alias("share"))


def product_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue per product with a dollar label."""
    return year_totals(_table(spark, data_dir))


def quarter_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of each quarter over all products."""
    return quarter_totals(_table(spark, data_dir))


def quarter_share_of_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's share of the grand total, with a percent label."""
    return quarter_share_of_total(_table(spark, data_dir))


def product_quarter_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's share of its product's yearly total."""
    return product_quarter_shares(_table(spark, data_dir))


PRODUCT_YEAR_TOTALS_SQL = """
SELECT product, CAST(freq.Q1 + freq.Q2 + freq.Q3 + freq.Q4 AS BIGINT) AS total,
       '$' || CAST(CAST(freq.Q1 + freq.Q2 + freq.Q3 + freq.Q4 AS BIGINT) AS VARCHAR) AS label
FROM product_quarters
"""

_QT = """
  SELECT 'Q1' AS quarter, CAST(sum(freq.Q1) AS BIGINT) AS amount FROM product_quarters
  UNION ALL SELECT 'Q2', CAST(sum(freq.Q2) AS BIGINT) FROM product_quarters
  UNION ALL SELECT 'Q3', CAST(sum(freq.Q3) AS BIGINT) FROM product_quarters
  UNION ALL SELECT 'Q4', CAST(sum(freq.Q4) AS BIGINT) FROM product_quarters
"""

QUARTER_TOTALS_SQL = _QT

QUARTER_SHARE_OF_TOTAL_SQL = f"""
WITH t AS ({_QT}), s AS (
  SELECT quarter, amount,
         floor(CASE WHEN sum(amount) OVER () = 0 THEN NULL
                    ELSE CAST(amount AS DOUBLE) * 100 / CAST(sum(amount) OVER () AS DOUBLE) END
               * 100 + 0.5) / 100 AS share
  FROM t)
SELECT quarter, amount, share,
       CASE WHEN share IS NULL THEN NULL
            ELSE regexp_replace(printf('%.2f', share), '\\.?0+$', '') || '%' END AS label
FROM s
"""

PRODUCT_QUARTER_SHARES_SQL = """
WITH r AS (
  SELECT product, q.quarter, q.value,
         coalesce(freq.Q1, 0) + coalesce(freq.Q2, 0) + coalesce(freq.Q3, 0)
           + coalesce(freq.Q4, 0) AS total
  FROM product_quarters,
       LATERAL (SELECT unnest([{'quarter': 'Q1', 'value': freq.Q1},
                               {'quarter': 'Q2', 'value': freq.Q2},
                               {'quarter': 'Q3', 'value': freq.Q3},
                               {'quarter': 'Q4', 'value': freq.Q4}], recursive := true)) q
  WHERE freq IS NOT NULL)
SELECT product, quarter, CAST(value AS BIGINT) AS value,
       floor(CASE WHEN total = 0 THEN NULL
                  ELSE CAST(value AS DOUBLE) / CAST(total AS DOUBLE) END * 100 * 100 + 0.5)
         / 100 AS share
FROM r
"""


def product_bar_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's yearly total as a fraction of the largest total."""
    totals = year_totals(_table(spark, data_dir)).drop("label")
    return RP.normalize_by_max(totals, None, {"total": "bar"})


PRODUCT_BAR_LENGTHS_SQL = """
SELECT product, total, total / nullif(max(total) OVER (), 0)::DOUBLE AS bar
FROM (SELECT product, CAST(freq.Q1 AS BIGINT) + freq.Q2 + freq.Q3 + freq.Q4 AS total
      FROM product_quarters)
"""
