"""General relational building blocks that are more than one Spark call.

Single calls (``select``/``alias``, ``filter``, ``orderBy``, ``limit``,
``unionByName``, ``createOrReplaceTempView``, ``spark.range``) are used
directly by the jobs and get no wrapper here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import dense_index


def split_fields(df: DataFrame, col: str, sep: str, names: list[str],
                 types: list[str] | None = None) -> DataFrame:
    """Split a text column on a regular expression and name the pieces by
    position; a missing piece is NULL.  ``types`` casts strictly, so a
    malformed number fails the job."""
    parts = F.split(F.col(col), sep)
    out = []
    for i, name in enumerate(names):
        piece = F.get(parts, i)
        if types and types[i] != "string":
            piece = piece.cast(types[i])
        out.append(piece.alias(name))
    return df.select(*out)


def recode_category(col: Column, mapping: dict, default: str) -> Column:
    """Map listed values to their codes (exact, case-sensitive) and every
    other value, NULL included, to ``default``."""
    expr = None
    for value, code in mapping.items():
        cond = col == F.lit(value)
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return F.lit(default) if expr is None else expr.otherwise(default)


def chunk_by_position(df: DataFrame, order: list, size: int = 5,
                      name: str = "chunk", position: str | None = None) -> DataFrame:
    """Give each run of ``size`` consecutive rows (in ``order``) one chunk
    number, 0-based, using the global index rather than a one-partition
    window.  ``position`` keeps each row's 0-based index under that name."""
    pos = position or "_pos"
    indexed = dense_index(df, order, pos)
    out = indexed.withColumn(name, F.floor(F.col(pos) / size).cast("long"))
    return out if position else out.drop(pos)


def cast_numeric(df: DataFrame, types: dict, strict: bool = True) -> DataFrame:
    """Cast the named columns; ``strict`` fails on a malformed value,
    otherwise it becomes NULL."""
    return df.select(*[
        ((F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])).alias(c)
         if c in types else F.col(c)) for c in df.columns])
