"""Repeated loads, late corrections and resumed jobs on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.slices import SlicedTable
from tidemark.plans import loads

LOG = "client_ip string, client_identity string, userid string, user_agent string, log_time timestamp, request_line string, status_code string, size int"
ORDER = "order_uid long, user_name string, product_id long, amount int, price decimal(32,2), order_time timestamp, ingest_time timestamp"


def request(day, line="GET /a?b=1 HTTP/1.1", code="200", ip="10.0.0.1"):
    return (ip, "-", "-", None, dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc), line, code, 5)


def content(frame):
    return sorted(map(repr, frame.collect()))


def test_a_slice_is_read_from_its_newest_write(spark, scratch_dir):
    table = SlicedTable(spark, scratch_dir, "v int", "day")
    assert table.read().count() == 0 and table.last_version() == -1
    rows = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02"), (3, None)], "v int, day string").withColumn("day", F.to_date("day"))
    table.write(rows, 0)
    table.write(rows.where("v = 2").withColumn("v", F.lit(20)), 1)
    table.write(rows.where("v = 2").withColumn("v", F.lit(20)), 1)  # repeated after a failure
    assert sorted(r.v for r in table.read().collect()) == [1, 3, 20]
    assert sorted(r.v for r in table.read(before=1).collect()) == [1, 2, 3]
    assert [r.v for r in table.read([dt.date(2025, 1, 2)]).collect()] == [20]
    # Rows of an unfinished write have no entry in the index.
    rows.write.partitionBy("day").parquet(f"{scratch_dir}/rows/write=half")
    assert table.read().count() == 3


def test_loading_again_replaces_days(spark, scratch_dir):
    rows = [request(1), request(1), request(1, code=" 404\n"), request(1, code="1404"), request(2, line="- "), request(2), request(2, line="GET  / HTTP/1.1", code=None)]
    table = loads.AccessLogTable(spark, scratch_dir)
    table.load(spark.createDataFrame(rows, LOG))
    clean, rejects = content(table.clean()), content(table.rejects())
    assert sorted((r.log_day.day, r.status, r.path, r.query) for r in table.clean().collect()) == [(1, 200, "/a", "b=1"), (1, 404, "/a", "b=1"), (2, 200, "/a", "b=1")]
    assert sorted((r.reason, r.status_code or "") for r in table.rejects().collect()) == [("request_line", ""), ("request_line", "200"), ("status_code", "1404")]
    table.load(spark.createDataFrame(rows, LOG))
    assert (content(table.clean()), content(table.rejects())) == (clean, rejects)
    table.load(spark.createDataFrame([request(2, ip="10.0.0.9")], LOG))
    assert sorted((r.log_day.day, r.client_ip) for r in table.clean().collect()) == [(1, "10.0.0.1")] * 2 + [(2, "10.0.0.9")]
    assert {r.log_day.day for r in table.rejects().collect()} == {1}


def test_more_log_rows_take_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 10, raising=False)
    table, tasks, setting = loads.AccessLogTable(spark, scratch_dir), [], "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    monkeypatch.setattr(table.rows, "write", lambda rows, version: tasks.append(spark.conf.get(setting)))
    table.load(spark.createDataFrame([request(1, ip=f"10.0.0.{i}") for i in range(100)], LOG))
    assert tasks == ["10"] and spark.conf.get(setting) == before


def test_a_load_shuffles_the_log_once(spark, scratch_dir, monkeypatch):
    table, plans = loads.AccessLogTable(spark, scratch_dir), []
    write = table.rows.write

    def note(rows, version):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, version)

    monkeypatch.setattr(table.rows, "write", note)
    at = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    blank = ("10.0.0.1", None, None, None, at, None, None, None)
    rows = [blank, blank, request(1), request(1), (*request(1)[:7], None), ("10.0.0.1", None, *request(1)[2:]), (*request(1)[:4], None, *request(1)[5:])]
    table.load(spark.createDataFrame(rows + [request(1, ip=f"10.0.1.{i % 50}") for i in range(100)], LOG))
    assert plans[0].count("Exchange") == 1
    assert table.clean().count() == 54 and table.rejects().count() == 1
    assert table.clean().where("log_day IS NULL").count() == 1
    table.load(spark.createDataFrame([], LOG))
    assert table.clean().count() == 54


def order(uid, day, amount=1, price="2.50", product=7):
    at = dt.datetime(2025, 3, day, 23, 59, tzinfo=dt.timezone.utc)
    return (uid, "x", product, amount, price and Decimal(price), at, at)


@pytest.fixture()
def pieces(spark):
    """Orders in three pieces: copies far apart, a late correction of the first day, NULLs."""
    parts = [[order(1, 1), order(2, 1, 3), order(2, 1, 3), order(3, 2, None)], [order(4, 3), order(1, 1)], [order(5, 1, 10), order(3, 2, None), order(6, 2, 2, None, None)]]
    return [spark.createDataFrame(p, ORDER) for p in parts]


EXPECTED = [(7, 1, 3, 14, "35.00"), (7, 2, 1, None, "None"), (7, 3, 1, 1, "2.50"), (None, 2, 1, 2, "None")]


def sales(frame):
    return sorted(((r.product_id, r.sale_day.day, r.orders, r.units, str(r.revenue)) for r in frame.collect()), key=lambda r: (r[0] is None, r))


def test_late_orders_correct_written_days(spark, scratch_dir, pieces):
    table = loads.DailySales(spark, scratch_dir)
    for number, piece in enumerate(pieces):
        table.merge(piece, number)
        table.merge(piece, number)  # a batch is repeated after a failure
    assert sales(table.read()) == EXPECTED
    whole = loads.DailySales(spark, f"{scratch_dir}/whole")
    whole.merge(pieces[2].union(pieces[0]).union(pieces[1]), 0)
    assert sales(whole.read()) == EXPECTED


def test_known_orders_are_not_sent_to_every_task(spark, scratch_dir, pieces, monkeypatch):
    table, plans = loads.DailySales(spark, scratch_dir), []
    write = table.counted.write

    def note(rows, version):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, version)

    monkeypatch.setattr(table.counted, "write", note)
    for number, piece in enumerate(pieces):
        table.merge(piece, number)
    assert "SortMergeJoin" in plans[1] and not any("BroadcastHashJoin" in plan for plan in plans)
    assert sales(table.read()) == EXPECTED


def test_sales_go_on_in_another_process(spark, scratch_dir, pieces):
    folder, source = f"{scratch_dir}/job", f"{scratch_dir}/orders"
    pieces[0].write.parquet(source)
    loads.follow_sales(spark, spark.readStream.schema(ORDER).parquet(source), folder)
    pieces[1].union(pieces[2]).write.mode("append").parquet(source)
    script = f"""
import sys
from decimal import Decimal
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from tidemark import build_session
from tidemark.plans import loads
spark = build_session("local[2]", conf={{"spark.sql.shuffle.partitions": "4"}})
for _ in range(2):
    print("rows", loads.follow_sales(spark, spark.readStream.schema({ORDER!r}).parquet({source!r}), {folder!r}).count())
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, cwd=scratch_dir)
    assert done.stdout.split() == ["rows", "4"] * 2, done.stderr[-2000:]
    assert sales(loads.DailySales(spark, folder).read()) == EXPECTED
