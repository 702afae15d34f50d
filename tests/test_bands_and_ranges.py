"""Joins on a range alone, value frames cut into chunks, and even ranges for numbering rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import band_join
from tidemark.plans.orders import overpriced_orders
from tidemark.sources.sample import dense_numbers, even_ranges


@pytest.mark.parametrize("below,above", [(5, 0), (3, 4), (0, 0), (0, 9)])
def test_band_join_equals_all_pairs(spark, below, above):
    draw = random.Random(below)
    # A third of the right side has one value, which lies on the border of a slice.
    left = [(i, draw.choice([None, *range(-60, 60)])) for i in range(150)]
    right = [(i, 20 if i % 3 == 0 else draw.choice([None, *range(-60, 60)])) for i in range(150)]
    frames = [spark.createDataFrame(rows, f"{name} long, v_{name} long") for name, rows in (("a", left), ("b", right))]
    joined = band_join(*frames, F.col("v_a"), F.col("v_b"), below=below, above=above)
    expected = [(i, v, j, w) for i, v in left for j, w in right if None not in (v, w) and v - below <= w <= v + above]
    assert sorted(map(tuple, joined.collect())) == sorted(expected) and joined.columns == ["a", "v_a", "b", "v_b"]
    plan = joined._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_one_far_off_id_leaves_ranges_even(spark):
    ids = [*range(4000), 10**15]
    random.Random(1).shuffle(ids)
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    sizes = [r["count"] for r in even_ranges(rows, "id", 8).groupBy("range_no").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * len(ids) / 8
    numbered, total = dense_numbers(rows, "id", rows_per_bucket=500)
    assert total == 4001 and [r.row_no for r in numbered.orderBy("id").collect()] == list(range(4001))


def test_overpriced_orders(spark, scratch_dir):
    orders = [(1, 7, "5.01"), (2, 7, "5.00"), (3, 7, "4.99"), (4, 7, None), (5, None, "9.00"), (6, 8, "9.00"), (7, 9, "9.00"), (1, 7, "5.01")]
    spark.createDataFrame(orders, "order_uid long, product_id long, price string").withColumn("price", F.col("price").cast("decimal(32,2)")).write.parquet(f"{scratch_dir}/order_events.parquet")
    spark.createDataFrame([(7, "5.00"), (8, None)], "product_id long, list_price string").withColumn("list_price", F.col("list_price").cast("decimal(32,2)")).write.parquet(f"{scratch_dir}/products.parquet")
    assert [(r.order_uid, str(r.excess)) for r in overpriced_orders(spark, scratch_dir).collect()] == [(1, "0.01")] * 2
