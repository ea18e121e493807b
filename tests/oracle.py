"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("access_lines", "feed_lines", "site_feed_lines", "posts", "log_sources", "stop_words")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        # pandas turns DATE into a midnight timestamp; compare Spark dates the same way.
        return dt.datetime(value.year, value.month, value.day)
    return value


def _sort_key(row: tuple) -> tuple:
    # Exact values first, so rows line up by their keys; doubles last, rounded.
    exact = tuple((v is None, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 5) for v in row if isinstance(v, float))
    return exact + approx


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def spark_rows(sdf, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or sdf.columns
    rows = [tuple(_norm(r[c]) for c in columns) for r in sdf.collect()]
    return sorted(rows, key=_sort_key)


def same_row(a: tuple, b: tuple, tol: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def assert_matches(sdf, sql: str, data_dir: str) -> None:
    """Assert the Spark frame holds the same multiset of rows as the DuckDB query."""
    expected = duckdb_result(sql, data_dir)
    columns = list(sdf.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = spark_rows(sdf, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not same_row(g, w)]
    assert not mismatches, mismatches[:5]
