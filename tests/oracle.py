"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(value, digits: int):
    if hasattr(value, "tolist") and not isinstance(value, (pd.Timestamp,)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if value is None or (not isinstance(value, (str, bytes)) and pd.isna(value)):
        return None
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, (int, float)):
        value = float(value)
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if hasattr(value, "isoformat"):
        text = value.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_matches(spark_df, root: str, sql: str, digits: int = 6) -> int:
    """Assert equal column names and equal bags of rows; returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_frame(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    got_rows, want_rows = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    mismatches = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not mismatches, mismatches[:5]
    return len(got_rows)
