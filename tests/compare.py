"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("thesis_files", "thesis_pages", "thesis_documents", "thesis_covers", "match_points", "lemma_forms", "lemma_suffixes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, int)):
        return norm(v.item(), digits)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(norm(r, digits) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(norm(r, digits) for r in cur.fetchall())


def assert_same(df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    con = duck(tables_dir)
    names, expected = duck_rows(con, sql, digits)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    actual = spark_rows(df, digits)
    if actual != expected:
        missing = list((expected - actual).items())[:3]
        extra = list((actual - expected).items())[:3]
        raise AssertionError(f"missing {sum((expected - actual).values())}: {missing}\nextra {sum((actual - expected).values())}: {extra}")
    return sum(expected.values())
