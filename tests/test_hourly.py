"""The hourly 24-hour report from closed hours, and the orders that a watermark drops."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tidemark.plans import hourly
from tidemark.plans.streams import product_day_hop_frame
from tidemark.streaming.runner import run_for_each_batch

ORDER = "order_uid long, product_id long, amount int, order_time timestamp, ingest_time timestamp"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def order(uid, minute, late_by=0, product=1, amount=2):
    """An order that arrives at ``minute`` and was placed ``late_by`` minutes earlier."""
    arrives = START + dt.timedelta(minutes=minute)
    return (uid, product, amount, arrives - dt.timedelta(minutes=late_by), arrives)


def stage(spark, folder, pieces):
    for rows in pieces:
        spark.createDataFrame(rows, ORDER).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ORDER).option("maxFilesPerTrigger", "1").parquet(folder)


def windows_of(rows, until):
    """Count and sum per product and window that ends by ``until`` (hours), adding up row by row."""
    out = {}
    for _, product, amount, at, _ in rows:
        hour = int((at - START).total_seconds() // 3600)
        for end in range(hour + 1, hour + 25):
            if end <= until:
                num, total = out.get((product, end), (0, None))
                out[product, end] = (num + 1, total if amount is None else (total or 0) + amount)
    return out


def found(frame):
    rows = [((r.product_id, int((r.hop_end - START.replace(tzinfo=None)).total_seconds() // 3600)), (r.num, r.total_amount)) for r in frame.collect()]
    assert len(dict(rows)) == len(rows)  # each window once
    return dict(rows)


def test_windows_from_closed_hours_and_resume(spark, scratch_dir):
    draw = random.Random(1)
    # Hours 30 to 33 have no orders; the last order is at 40:10, so the hours up to 40 are over.
    minutes = sorted(draw.choice([*range(0, 1800), *range(1980, 2400)]) for _ in range(120)) + [2410]
    rows = [order(i, m, product=draw.choice([1, 2, None]), amount=draw.choice([1, 5, None])) for i, m in enumerate(minutes)]
    orders = stage(spark, f"{scratch_dir}/in", [rows[:40], rows[40:80]])
    first = found(hourly.follow_day_windows(spark, orders, f"{scratch_dir}/job"))
    seen = int((max(r[3] for r in rows[:80]) - dt.timedelta(seconds=1) - START).total_seconds() // 3600)
    assert first == windows_of(rows[:80], seen)
    stage(spark, f"{scratch_dir}/in", [rows[80:]])
    for _ in range(2):  # the second run has no new input
        assert found(hourly.follow_day_windows(spark, orders, f"{scratch_dir}/job")) == windows_of(rows, 40)


def test_a_late_order_misses_all_windows_or_none(spark, scratch_dir):
    rows = [order(1, 10), order(2, 300), order(3, 310), order(4, 320, late_by=300), order(5, 330, late_by=5), order(6, 2000)]
    orders = stage(spark, f"{scratch_dir}/in", [[r] for r in rows])
    got = found(hourly.follow_day_windows(spark, orders, f"{scratch_dir}/job"))
    assert got == windows_of([r for r in rows if r[0] != 4], 33)


def test_state_holds_hours_instead_of_windows(spark, scratch_dir):
    orders = stage(spark, f"{scratch_dir}/in", [[order(i, 60 * h + 5, product=i) for i in range(20)] for h in (0, 1, 2)])
    sizes = []
    for name, frame in (("hours", hourly.hour_totals(orders)), ("windows", product_day_hop_frame(orders))):
        reports = run_for_each_batch(frame, lambda batch, number: batch.write.format("noop").mode("overwrite").save(), checkpoint=f"{scratch_dir}/{name}")
        sizes.append(max(r.stateOperators[0].numRowsTotal for r in reports))
    assert sizes[0] * 10 < sizes[1]


def test_dropped_orders_are_counted(spark, scratch_dir):
    day = 24 * 60
    rows = [order(1, 30), order(2, day + 30), order(3, 2 * day + 30), order(4, 3 * day + 600, late_by=3 * day), order(5, 3 * day + 600),
            order(6, 3 * day + 601, late_by=day), order(7, 4 * day + 300)]
    drops, pieces = hourly.watermark_drops(spark, spark.createDataFrame(rows, ORDER), scratch_dir)
    got = {int((r.hop_end - START.replace(tzinfo=None)).total_seconds() // 3600): (r.rows_in, r.rows_dropped, r.late_estimate) for r in drops.collect()}
    # Order 4 belongs to hour 10 of the first day. Of its windows, ending at hours 11 to 34, all had ended two days later.
    assert [got[end] for end in (10, 11, 24, 34)] == [(1, 0, 0), (2, 1, 1), (2, 1, 1), (2, 1, 1)]
    # Order 6 was placed at 58:01. When its piece began the watermark stood at 48:30, so it is in the report,
    # though order 5 came just before it and closed its windows by arrival time.
    assert (got[59], got[73]) == ((2, 0, 1), (1, 0, 1))
    assert all(dropped <= estimate <= stored for stored, dropped, estimate in got.values())
    reported = [r.dropped for r in pieces.orderBy("piece_us").collect()]
    assert reported == [0, 0, 0, 24, 0]


def test_a_piece_takes_one_batch(spark, scratch_dir):
    rows = [order(i, i * 24 * 60 + 30) for i in range(3)]
    drops, _ = hourly.watermark_drops(spark, spark.createDataFrame(rows, ORDER), scratch_dir)
    assert drops.agg(F.sum("rows_in"), F.sum("rows_dropped")).first() == (2 * 24, 0)
    batches = [name for name in os.listdir(f"{scratch_dir}/checkpoint/commits") if name.isdigit()]
    assert len(batches) == 3 + 1  # the last one only closes windows


def test_nothing_arrives(spark, scratch_dir):
    empty = spark.createDataFrame([], ORDER)
    drops, pieces = hourly.watermark_drops(spark, empty, scratch_dir)
    assert drops.count() == 0 and pieces.where(F.col("dropped") > 0).count() == 0
