"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round halves toward +infinity: ``floor(x * 10^d + 0.5) / 10^d``.

    ``F.round`` rounds the decimal expansion of a double, so 1.005 becomes
    1.01 in Spark and 1.0 elsewhere; this formula gives one answer.
    """
    scale = float(10 ** digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def min_max_scale(col: Column, lo: Column, hi: Column, out_lo: float = 0.0,
                  out_hi: float = 1.0) -> Column:
    """Map ``col`` from ``[lo, hi]`` to ``[out_lo, out_hi]``; a constant
    column (``hi == lo``) maps to ``out_lo``."""
    span = hi - lo
    return F.when(col.isNull(), F.lit(None).cast("double")).when(
        span == 0, F.lit(out_lo)
    ).otherwise(
        F.lit(out_lo) + (col - lo) / span * F.lit(out_hi - out_lo)
    )


def signed_sqrt(col: Column) -> Column:
    """``sign(x) * sqrt(|x|)``: a square-root scale that keeps order."""
    return F.signum(col) * F.sqrt(F.abs(col))


def positive_log(col: Column) -> Column:
    """Natural log, NULL for non-positive input."""
    return F.when(col > 0, F.log(col))


def trim_decimal_label(col: Column, suffix: str = "") -> Column:
    """Write a number with up to two decimals, trailing zeros dropped
    (``33.33``, ``12.5``, ``25``), followed by ``suffix``."""
    text = F.regexp_replace(F.format_string("%.2f", col), r"\.?0+$", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(text, F.lit(suffix))
    )
