"""Scatterplot data over ``measurements``: flower specimens whose sizes were
typed in as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import min_max_scale, positive_log, signed_sqrt
from tessera.operators.relational import cast_numeric, recode_category
from tessera.session import read_table

SIZES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SYMBOLS = {"setosa": "circle", "versicolor": "square"}
# A plain decimal: no units, no type suffix, no NaN or Infinity.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numbers(specimens: DataFrame) -> DataFrame:
    """The size columns as doubles; what is no plain decimal within range
    becomes NULL."""
    text = {c: F.trim(F.col(c), F.lit(" \t\r\n")) for c in SIZES}
    plain = specimens.withColumns({c: F.when(t.rlike(DECIMAL), t) for c, t in text.items()})
    cast = cast_numeric(plain, dict.fromkeys(SIZES, "double"), strict=False)
    return cast.withColumns({c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in SIZES})


def measurement_scatter_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen on linear, log and square-root axes from 0 to 1, with
    its symbol.  The extremes come from one aggregate over all specimens."""
    rows = numbers(read_table(spark, data_dir, "measurements"))
    axes = {f"{c}_linear": F.col(c) for c in SIZES}
    axes |= {f"{c}_log": positive_log(F.col(c)) for c in SIZES[:2]}
    axes |= {f"{c}_sqrt": signed_sqrt(F.col(c)) for c in SIZES[:2]}
    ends = rows.agg(*[f(x).alias(f"{n}_{a}") for a, x in axes.items()
                      for n, f in (("lo", F.min), ("hi", F.max))]).first()
    end = lambda name: F.lit(ends[name]).cast("double")
    return rows.select(
        "specimen_id", "species",
        recode_category(F.col("species"), SYMBOLS, "triangle-down").alias("symbol"),
        *[min_max_scale(x, end(f"lo_{a}"), end(f"hi_{a}")).alias(a) for a, x in axes.items()],
        (F.col("sepal_length") * F.col("sepal_length")).alias("size"))


def _scaled(t: str, name: str) -> str:
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN max({t}) OVER () = min({t}) OVER () THEN 0.0 "
            f"ELSE ({t} - min({t}) OVER ()) / (max({t}) OVER () - min({t}) OVER ()) END AS {name}")


_NUMBERS = ", ".join(
    f"CASE WHEN regexp_full_match(trim({c}, E' \\t\\r\\n'), "
    rf"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"AND isfinite(TRY_CAST(trim({c}, E' \\t\\r\\n') AS DOUBLE)) "
    f"THEN TRY_CAST(trim({c}, E' \\t\\r\\n') AS DOUBLE) END AS {c}" for c in SIZES)
_AXES = ", ".join(
    [_scaled(c, f"{c}_linear") for c in SIZES]
    + [_scaled(f"(CASE WHEN {c} > 0 THEN ln({c}) END)", f"{c}_log") for c in SIZES[:2]]
    + [_scaled(f"(sign({c}) * sqrt(abs({c})))", f"{c}_sqrt") for c in SIZES[:2]])
MEASUREMENT_SCATTER_SCALES_SQL = f"""
SELECT specimen_id, species,
       CASE species WHEN 'setosa' THEN 'circle' WHEN 'versicolor' THEN 'square'
                    ELSE 'triangle-down' END AS symbol,
       {_AXES}, sepal_length * sepal_length AS size
FROM (SELECT specimen_id, species, {_NUMBERS} FROM measurements)
"""
