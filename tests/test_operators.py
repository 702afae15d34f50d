"""Chunked operators against brute-force Spark windows, on made-up rows with a hot key.

One key holds about a third of the rows, other keys are sparse, NULL keys and values
appear, and several rows share a timestamp.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import joins
from tidemark.operators.sessions import session_aggregate

BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", "d", None, "e "])
        minutes = rng.choice([rng.randint(0, 60 * 24 * 6), 720, 1440, 2160])
        when = BASE + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 30]))
        value = None if rng.random() < 0.05 else rng.randint(-3, 40)
        rows.append((i, key, when, value))
    rows += rows[:50]  # exact repeats
    return spark.createDataFrame(rows, "id long, k string, ts timestamp, v int")


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_sessions_match_lag_method(events):
    gap_us = 12 * 3_600_000_000
    got = session_aggregate(events, "ts", gap="12 hours", keys=["k"],
                            aggs={"n": ("rows", None), "s": ("sum", "v")})
    w = Window.partitionBy("k").orderBy("ts")
    t = F.unix_micros("ts")
    marked = events.withColumn("new", F.coalesce((t - F.lag(t).over(w)) > gap_us, F.lit(True)).cast("int"))
    marked = marked.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = marked.groupBy("k", "sid").agg(
        F.min("ts").alias("session_start"),
        (F.max("ts") + F.expr("INTERVAL 12 HOURS")).alias("session_end"),
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")).drop("sid")
    _same(got, want)


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    rows = [("u", BASE), ("u", BASE + dt.timedelta(hours=12)), ("u", BASE + dt.timedelta(hours=24, seconds=1))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = session_aggregate(df, "ts", gap="12 hours", keys=["k"], aggs={"n": ("rows", None)})
    assert sorted(r["n"] for r in got.collect()) == [1, 2]


def test_not_in_with_null_in_subquery_keeps_nothing(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    values = spark.createDataFrame([(1,), (None,)], "x long")
    assert joins.not_in(facts, "k", values, "x").count() == 0
    clean = spark.createDataFrame([(1,)], "x long")
    assert [r["k"] for r in joins.not_in(facts, "k", clean, "x").collect()] == [2]
    assert joins.not_in(facts, "k", clean.limit(0), "x").count() == facts.count()  # also a NULL key


def test_full_join_keeps_each_side_once(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "fk long, f string")
    dims = spark.createDataFrame([(1, "one"), (2, "two")], "dk long, d string")
    got = sorted(map(tuple, joins.full_join(facts, dims, "fk", "dk").select("f", "d").collect()),
                 key=repr)
    assert got == sorted([("a", "one"), ("b", "one"), ("c", None), ("d", None), (None, "two")], key=repr)
