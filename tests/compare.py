"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["reviews", "product_meta", "news_files", "news_sources", "stop_terms", "search_queries"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _is_float(series: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(series)


def _canon(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime) and value.time() == datetime.time(0):
        return value.date()
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(frame: pd.DataFrame, columns: list[str], float_cols: set[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        row = []
        for col, value in zip(columns, rec):
            value = _canon(value)
            if col in float_cols and value is not None:
                value = float(value)
            row.append(value)
        out.append(tuple(row))
    key_idx = [i for i, c in enumerate(columns) if c not in float_cols]
    return sorted(out, key=lambda r: tuple((r[i] is None, str(r[i])) for i in key_idx))


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Assert two results hold the same multiset of rows; doubles compare approximately."""
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    assert len(spark_df) == len(expected), f"{len(spark_df)} rows != {len(expected)} expected"
    columns = list(expected.columns)
    float_cols = {c for c in columns if _is_float(expected[c]) or _is_float(spark_df[c])}
    got = _rows(spark_df, columns, float_cols)
    want = _rows(expected, columns, float_cols)
    for g, w in zip(got, want):
        for col, a, b in zip(columns, g, w):
            if col in float_cols and a is not None and b is not None:
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (col, g, w)
            else:
                assert a == b, (col, g, w)
