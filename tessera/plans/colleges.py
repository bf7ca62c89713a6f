"""College report tables over ``colleges``: top ROI lists per SAT band
(below 1000, 1000 to 1128 inclusive, above 1128), their per-band
normalisation and running circle offsets, a nested JSON round trip of the
bands, measure extents for axes, and scatterplot scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import min_max_scale, positive_log, signed_sqrt
from tessera.operators import reports as RP
from tessera.session import fresh_dir, read_table
from tessera.sources.json_records import read_json, write_json_object

BANDS = ["start", "middle", "end"]
LOW_CUT, HIGH_CUT, TOP_N = 1000, 1128, 19
MEASURES = ["sat", "roi", "avg_net_price", "med_earning", "repayment_rate", "pct_loan"]
RECORD_FIELDS = ["name", "roi", "avg_net_price", "med_earning", "repayment_rate", "pct_loan"]


def band_of(sat) -> F.Column:
    """SAT band; both cut values belong to the middle band, NULL to none."""
    return (F.when(sat < LOW_CUT, "start").when(sat <= HIGH_CUT, "middle")
            .when(sat > HIGH_CUT, "end"))


def band_top_rows(colleges: DataFrame, n: int = TOP_N) -> DataFrame:
    """Every column of the top ``n`` colleges by ROI per band, plus
    ``band`` and ``rank`` (ROI descending, then college id)."""
    banded = colleges.withColumn("band", band_of(F.col("sat"))).filter(
        F.col("band").isNotNull())
    return RP.top_per_group(banded, "band",
                            [F.col("roi").desc(), F.col("college_id").asc()], n)


def college_band_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 19 colleges by ROI in each SAT band."""
    return band_top_rows(read_table(spark, data_dir, "colleges")).select(
        "band", "rank", "college_id", "name", "sat", "roi")


def college_band_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure of the banded top lists over its band maximum."""
    top = band_top_rows(read_table(spark, data_dir, "colleges"))
    norm = RP.normalize_by_max(top, "band", {
        "roi": "roi_norm", "avg_net_price": "price_norm", "med_earning": "earning_norm",
        "repayment_rate": "repayment_norm", "pct_loan": "loan_norm"})
    return norm.select("band", "rank", "college_id", "roi_norm", "price_norm",
                       "earning_norm", "repayment_norm", "loan_norm")


def college_band_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running circle offsets (size + previous size + 30) per band."""
    top = band_top_rows(read_table(spark, data_dir, "colleges")).withColumn(
        "size", F.col("roi").cast("double"))
    return RP.running_offset(top, "band", "rank", "size").select(
        "band", "rank", "college_id", "size", "offset")


def band_object(top: DataFrame) -> DataFrame:
    """One row whose fields ``start``, ``middle`` and ``end`` hold each band's
    records in rank order.  Each band holds at most ``TOP_N`` records."""
    rec = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    per_band = top.groupBy("band").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), rec.alias("r")))).alias("items"))
    wide = per_band.groupBy().pivot("band", BANDS).agg(F.first("items"))
    return wide.select(*[
        F.coalesce(F.transform(F.col(b), lambda x: x["r"]),
                   F.array().cast(f"array<{_RECORD_TYPE}>")).alias(b) for b in BANDS])


_RECORD_TYPE = ("struct<name:string,roi:double,avg_net_price:double,med_earning:double,"
                "repayment_rate:double,pct_loan:double>")
BANDS_SCHEMA = ", ".join(f"{b} array<{_RECORD_TYPE}>" for b in BANDS)


def unnest_bands(obj: DataFrame) -> DataFrame:
    """One ``(band, pos, record fields...)`` row per array element."""
    longs = obj.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).alias("items")) for b in BANDS])))
    return longs.select("band", F.posexplode("items").alias("pos", "r")).select(
        "band", F.col("pos").cast("int").alias("pos"), "r.*")


def college_bands_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the banded top lists as one nested JSON object, read it back
    under the declared schema and unnest it to rows."""
    path = fresh_dir(spark, "college-bands")
    write_json_object(band_object(band_top_rows(read_table(spark, data_dir, "colleges"))), path)
    return unnest_bands(read_json(spark, path, BANDS_SCHEMA))


def college_measure_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each numeric measure, as doubles."""
    c = read_table(spark, data_dir, "colleges")
    ext = c.agg(*[f(F.col(m).cast("double")).alias(f"{k}_{m}")
                  for m in MEASURES for f, k in ((F.min, "lo"), (F.max, "hi"))])
    return ext.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"lo_{m}").alias("min_value"),
                 F.col(f"hi_{m}").alias("max_value")) for m in MEASURES])))


def college_scatter_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net price on a linear scale, earnings on a log scale and ROI on a
    square-root scale, each mapped to 0..1 by its exact extent.  One
    aggregate finds the six extremes, which are then applied as constants."""
    c = read_table(spark, data_dir, "colleges")
    t = c.select("college_id", F.col("avg_net_price").cast("double").alias("p"),
                 positive_log(F.col("med_earning").cast("double")).alias("t"),
                 signed_sqrt(F.col("roi").cast("double")).alias("s"))
    ext = t.agg(*[f(x).alias(f"{k}{x}") for x in ("p", "t", "s")
                  for f, k in ((F.min, "lo"), (F.max, "hi"))]).first()

    def lit(v):
        return F.lit(v).cast("double")

    return t.select("college_id", *[
        min_max_scale(F.col(x), lit(ext[f"lo{x}"]), lit(ext[f"hi{x}"])).alias(name)
        for x, name in (("p", "x_linear"), ("t", "y_log"), ("s", "r_sqrt"))])


_TOP = """
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY roi DESC, college_id) AS INTEGER) AS rank
    FROM (SELECT *, CASE WHEN sat < 1000 THEN 'start' WHEN sat <= 1128 THEN 'middle'
                         WHEN sat > 1128 THEN 'end' END AS band FROM colleges)
    WHERE band IS NOT NULL)
  WHERE rank <= 19
"""

COLLEGE_BAND_TOP_SQL = f"SELECT band, rank, college_id, name, sat, roi FROM ({_TOP})"


def _norm(col):
    return (f"CASE WHEN max({col}) OVER (PARTITION BY band) = 0 THEN NULL "
            f"ELSE {col} / max({col}) OVER (PARTITION BY band) END")


COLLEGE_BAND_NORMALIZED_SQL = f"""
SELECT band, rank, college_id, {_norm('roi')} AS roi_norm, {_norm('avg_net_price')} AS price_norm,
       {_norm('med_earning')} AS earning_norm, {_norm('repayment_rate')} AS repayment_norm,
       {_norm('pct_loan')} AS loan_norm
FROM ({_TOP})
"""

COLLEGE_BAND_OFFSETS_SQL = f"""
SELECT band, rank, college_id, size,
       sum(size + prev + 30) OVER (PARTITION BY band ORDER BY rank
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "offset"
FROM (SELECT band, rank, college_id, CAST(roi AS DOUBLE) AS size,
             coalesce(lag(CAST(roi AS DOUBLE)) OVER (PARTITION BY band ORDER BY rank), 0) AS prev
      FROM ({_TOP}))
"""

COLLEGE_BANDS_JSON_ROUNDTRIP_SQL = f"""
SELECT band, rank - 1 AS pos, name, roi, avg_net_price, med_earning, repayment_rate, pct_loan
FROM ({_TOP})
"""

COLLEGE_MEASURE_EXTENTS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST(min({m}) AS DOUBLE) AS min_value, "
    f"CAST(max({m}) AS DOUBLE) AS max_value FROM colleges" for m in MEASURES)

COLLEGE_SCATTER_SCALES_SQL = """
WITH t AS (SELECT college_id, CAST(avg_net_price AS DOUBLE) AS p,
                  CASE WHEN med_earning > 0 THEN ln(med_earning) END AS t,
                  sign(roi) * sqrt(abs(roi)) AS s FROM colleges),
e AS (SELECT min(p) AS lp, max(p) AS hp, min(t) AS lt, max(t) AS ht, min(s) AS ls, max(s) AS hs FROM t)
SELECT college_id,
       CASE WHEN p IS NULL THEN NULL WHEN hp = lp THEN 0.0 ELSE (p - lp) / (hp - lp) END AS x_linear,
       CASE WHEN t IS NULL THEN NULL WHEN ht = lt THEN 0.0 ELSE (t - lt) / (ht - lt) END AS y_log,
       CASE WHEN s IS NULL THEN NULL WHEN hs = ls THEN 0.0 ELSE (s - ls) / (hs - ls) END AS r_sqrt
FROM t, e
"""
