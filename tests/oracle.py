"""Compare a Spark DataFrame with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ad_impressions", "score_requests", "browse_log", "submission_template")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _canon(v, places: int):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "null"
        r = round(v, places)
        return repr(int(r)) if r == int(r) else repr(r)
    if isinstance(v, int):
        return repr(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return _canon(float(v), places)
    except ImportError:
        pass
    return str(v)


def canonical(rows, places: int = 6):
    return sorted(tuple(_canon(v, places) for v in r) for r in rows)


def assert_matches(df, sql: str, data_dir: str, places: int = 6):
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = canonical([tuple(r) for r in df.collect()], places)
    want = canonical(expected, places)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
