"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["order_events", "products", "server_logs", "score_lines", "timed_values", "text_lines"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, value.isoformat())
    if isinstance(value, dt.date):
        return (1, value.isoformat())
    if isinstance(value, Decimal):
        return (1, f"{value:.6f}")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, f"{value:.6g}")
    if isinstance(value, int):
        return (1, f"{value:.6f}" if abs(value) < 10**15 else str(value))
    return (1, str(value))


def rows_of(records) -> list:
    return sorted(tuple(canon(v) for v in r) for r in records)


def assert_same(spark_df, sql: str, base_dir: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    con = duck(base_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    got = spark_df.collect()
    if ordered:
        assert [tuple(canon(v) for v in r) for r in got] == [tuple(canon(v) for v in r) for r in expected]
    else:
        g, e = rows_of(got), rows_of(expected)
        if g != e:
            gs, es = set(g), set(e)
            missing = [r for r in e if r not in gs][:5]
            extra = [r for r in g if r not in es][:5]
            raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    return len(got)
