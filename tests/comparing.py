"""Comparison of query results with SQL over the same tables."""

from __future__ import annotations

import math

TABLES = (
    "campaigns",
    "feed_files",
    "feed_lines",
    "match_lines",
    "exposures",
    "banner_frames",
    "creatives",
    "score_requests",
)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(sql: str, root: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, root: str):
    got = normalized_rows(tuple(r) for r in df.collect())
    want = normalized_rows(duckdb_rows(sql, root))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
