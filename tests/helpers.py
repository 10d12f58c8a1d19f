"""Comparison helpers: run DuckDB SQL over the Parquet tables and compare rows with Spark's."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["log_lines", "log_files", "geo_responses", "vector_lines", "embeddings", "nation"]


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return v.timestamp()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def normalize(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_result, digits=9):
    cols, expected = duck_result
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = normalize(rows_of(spark_df), digits)
    want = normalize(expected, digits)
    assert len(got) == len(want)
    assert got == want
