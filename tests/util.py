"""Helpers for comparing job results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb

TABLES = ["report_records", "incident_events", "tree_records", "line_records", "session_store",
          "events", "documents"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], v["value"])))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> Counter:
    return norm_rows(df.collect())


def assert_same(df, con, sql: str) -> int:
    """The DataFrame and the SQL give the same multiset of rows; returns the row count."""
    got = spark_rows(df)
    want = norm_rows(con.execute(sql).fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra={extra} missing={missing}")
    return sum(got.values())
