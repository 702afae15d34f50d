"""Customer scores, baskets, careers and lapses on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import subprocess
import sys
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tidemark.plans import careers, customers, lapses
from tidemark.plans.scores import ingest_score_feed

ORDER = "order_uid long, user_name string, product_id long, amount int, price decimal(32,2), order_time timestamp, ingest_time timestamp"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def order(uid, user, day, product=1, amount=1, price="1.00"):
    at = START + dt.timedelta(days=day)
    return (uid, user, product, amount, price and Decimal(price), at, at)


@pytest.mark.parametrize("count", [0, 1, 3, 5, 23])
def test_scores_follow_how_many_are_better(spark, count):
    draw = random.Random(count)
    rows = [order(uid, f"{draw.choice([' ', ''])}U{uid % count}", draw.randrange(6), 1, draw.choice([None, 1, 2]), draw.choice([None, "3.50"]))
            for uid in range(count * 3)] + [order(-1, None, 9)]
    totals = customers.customer_totals(spark.createDataFrame(rows + rows[:4], ORDER)).cache()
    found = customers.rfm_scores(totals).collect()
    assert len(found) == count
    for name, column in customers.SCORES.items():
        for row in found:
            better = sum(other[column] > row[column] for other in found)
            assert row[name] == 5 - 5 * better // count


def test_companions_equal_counted_pairs(spark):
    draw = random.Random(3)
    rows = [order(uid, draw.choice(["a", "A ", "b", None]), draw.randrange(12), draw.choice([None, *range(1, 8)])) for uid in range(150)]
    baskets: dict = {}
    for _, user, product, *_, at, _ in rows:
        if user and product and product != 7:  # 7 is not in the catalog
            baskets.setdefault((user.strip().lower(), at), set()).add(product)
    together = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    expected = []
    for product in range(1, 7):
        shared = sorted((-n, *(set(pair) - {product})) for pair, n in together.items() if product in pair and n >= 3)[:2]
        held = sum(product in basket for basket in baskets.values())
        expected += [(product, place, other, -n, -n / held) for place, (n, other) in enumerate(shared, 1)]
    catalog = spark.createDataFrame([(p,) for p in range(1, 7)], "product_id long")
    found = customers.bought_together(spark.createDataFrame(rows + rows[:9], ORDER), catalog, min_baskets=3, k=2)
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_more_orders_take_more_tasks_to_pair(spark, monkeypatch):
    monkeypatch.setattr(customers, "ORDERS_PER_TASK", 10, raising=False)
    rows = [order(uid, f"u{uid % 9}", uid % 3, uid % 7 or None) for uid in range(95)]
    catalog = spark.createDataFrame([(p,) for p in range(1, 7)], "product_id long")
    few, many = (customers.bought_together(spark.createDataFrame(r, ORDER), catalog) for r in (rows[:0], rows))
    tasks = [re.findall(r"hashpartitioning\(customer#\d+, day#\d+, (\d+)\)", f._jdf.queryExecution().executedPlan().toString()) for f in (few, many)]
    assert tasks == [[str(spark.sparkContext.defaultParallelism)], ["10"]]
    assert few.count() == 0 and many.count() > 0


def test_careers_take_the_last_line_of_a_season(spark, scratch_dir):
    lines = ["20-21,Ada Quill,10,1,30.5,1,1,1,5.5", "﻿20-21,Ada Quill ,12,1,30.5,1,1,1,7.5\r", "21-22,Ada Quill,8,1,30,1,1,1,20",
             "21-22,Bo Fenn,0,0,0,0,0,0,-1.5", "21-22,Bo Fenn,1x,0,0,0,0,0,3", "21-22,Bo Fenn,12345,0,0,0,0,0,3", " ", "a,b"]
    sent = [50, 50, 9, 1, 2, 3, 4, 5]
    feed = spark.createDataFrame([(n, "f", s, line) for n, (s, line) in enumerate(zip(sent, lines))], "line_id long, file_name string, emit_ms long, line string")
    records, quarantine = ingest_score_feed(spark, feed, f"{scratch_dir}/feed", games=True)
    assert sorted(map(tuple, careers.careers(records).collect())) == [
        ("Ada Quill", 2, 20, 250.0, 12.5, 20.0), ("Bo Fenn", 1, 0, 0.0, None, -1.5)]
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(4, "bad_number"), (5, "bad_number"), (6, "blank"), (7, "field_count")]


def spells(frame):
    return sorted((r.customer, r.last_order.day, r.returned and r.returned.day) for r in frame.collect())


def test_late_orders_correct_lapses(spark, scratch_dir):
    table = lapses.Lapses(spark, scratch_dir, buckets=3)
    pieces = [[order(1, "a", 0), order(2, "B ", 0), order(3, None, 7)], [order(4, None, 8), order(5, "b", 9)],
              [order(6, "a", 5), order(7, "b", 4)], [order(8, None, 20), order(9, None, 20)]]
    expected = [[], [("a", 1, None), ("b", 1, 10)], [], [("a", 6, None), ("b", 10, None)]]
    for number, (piece, lapsed) in enumerate(zip(pieces, expected)):
        for _ in range(2):  # a batch is repeated after a failure
            table.merge(spark.createDataFrame(piece, ORDER), number)
        assert spells(table.read()) == lapsed


def test_lapses_go_on_in_another_process(spark, scratch_dir):
    folder, source = f"{scratch_dir}/job", f"{scratch_dir}/orders"
    spark.createDataFrame([order(1, "a", 0), order(2, "b", 9)], ORDER).write.parquet(source)
    assert spells(lapses.follow_lapses(spark, spark.readStream.schema(ORDER).parquet(source), folder)) == [("a", 1, None)]
    spark.createDataFrame([order(3, "a", 10), order(4, "b", 1)], ORDER).write.mode("append").parquet(source)
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from tidemark import build_session
from tidemark.plans import lapses
spark = build_session("local[2]", conf={{"spark.sql.shuffle.partitions": "4"}})
print("rows", lapses.follow_lapses(spark, spark.readStream.schema({ORDER!r}).parquet({source!r}), {folder!r}).count())
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, cwd=scratch_dir)
    assert done.stdout.split() == ["rows", "2"], done.stderr[-2000:]
    assert spells(lapses.Lapses(spark, f"{folder}/lapses").read()) == [("a", 1, 11), ("b", 2, 10)]
