"""Comparison helpers: Spark results against DuckDB SQL or Python brute force."""

from __future__ import annotations

import duckdb
import pandas as pd

PROJECT_TABLES = ["businesses", "reviews", "business_lines", "review_lines", "ratings",
                  "movies", "item_user_matrix", "rating_requests"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and not isinstance(v, str)):
        return tuple(_norm(x) for x in v)
    if v is None or pd.isna(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df: pd.DataFrame, columns=None) -> list[tuple]:
    columns = list(columns or df.columns)
    return sorted((tuple(_norm(x) for x in rec)
                   for rec in df[columns].itertuples(index=False, name=None)), key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns=None):
    columns = list(columns or expected.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
