"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["movies", "ratings", "overviews", "bigrams", "links", "follows",
          "readings", "forest_rows", "race_results", "team_rosters",
          "colleges", "product_quarters", "measurements"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """A comparable value: floats rounded, NaN and missing as None,
    arrays and structs as tuples, NumPy scalars as Python values."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    return v


def rows_of(pdf: pd.DataFrame) -> list:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False,
                rel: float = 1e-9):
    got = rows_of(spark_df.toPandas())
    exp = rows_of(expected)
    assert list(spark_df.columns) == list(expected.columns), (
        spark_df.columns, list(expected.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
