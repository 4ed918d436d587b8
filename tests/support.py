"""Shared helpers of the tests: input folders and row comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("conn_log_lines", "endpoint_rows", "state_rows")


def data_dir(name: str) -> str:
    """A folder of input tables under ``$TEST_DATA_DIR`` (``sf0.01``, ``odd``, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def normalize(value):
    """A value in a form that compares equal across Spark and DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The Spark DataFrame and the DuckDB statement give the same columns and multiset of rows."""
    columns, expected = duckdb_rows(sql, folder)
    assert df.columns == columns
    got = normalized_rows(df.collect())
    want = normalized_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
