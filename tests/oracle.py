"""Compare Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("taxi_rides", "taxi_fares", "account_txns", "word_events", "control_words",
          "text_lines", "persons")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 4))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9):
    """Multiset equality of Spark and DuckDB rows, floats within ``tol``."""
    cols = spark_df.columns
    got = sorted(spark_rows(spark_df), key=_key)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    want = sorted([tuple(_norm_value(v) for v in r) for r in cur.fetchall()], key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"{g} != {w}"
