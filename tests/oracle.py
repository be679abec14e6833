"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ("rating_lines", "title_lines", "lake_ratings")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, round(x, 6)))
        elif isinstance(x, dt.datetime | dt.date):
            out.append((2, x.isoformat()))
        else:
            out.append((3, repr(x)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, int | float) and isinstance(b, int | float) and not isinstance(a, bool):
        return a == b
    return a == b and type(a) is type(b)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    cols = spark_df.columns
    got = canonical(tuple(r) for r in spark_df.collect())
    want_cols, want_rows = duckdb_rows(sql, folder)
    assert want_cols == cols, (want_cols, cols)
    want = canonical(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _same(a, b), (a, b)
