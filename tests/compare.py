"""Order-free comparison of Spark and DuckDB results with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("patients", "visits", "lab_results", "patient_updates", "visit_surveys", "admissions", "lab_reports", "insurance_periods")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str):
    want_cols, want = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert got_cols == want_cols, f"columns differ:\n spark  {got_cols}\n duckdb {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"


def assert_frames_close(got_df, want_df):
    """Two Spark DataFrames hold the same rows, up to float rounding."""
    assert got_df.columns == want_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_df.collect()), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
