"""Reports whose result no SQL statement fixes, checked by their laws on the odd-rows copy
(NULLs, repeated rows, repeated keys) and at sf0.001."""

from __future__ import annotations

import datetime as dt
import ipaddress
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import generated, orders, scores, streams
from tidemark.sources import score_feed


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_replay_sample_draws_valid_records(spark, base):
    lines = spark.read.parquet(os.path.join(base, "score_lines.parquet"))
    valid = score_feed.valid_records(lines)
    sample = scores.score_replay_sample(spark, base, n=5000, seed=3)
    assert sample.count() == 5000
    assert sample.select("draw").distinct().count() == 5000
    missing = sample.join(valid, list(valid.columns), "left_anti")
    assert missing.count() == 0
    again = scores.score_replay_sample(spark, base, n=5000, seed=3)
    assert sample.exceptAll(again).count() == 0


def test_order_datagen_laws(spark, base):
    stored = spark.read.parquet(os.path.join(base, "order_events.parquet"))
    products = spark.read.parquet(os.path.join(base, "products.parquet")).count()
    out = generated.order_datagen(spark, base, seed=11)
    n = stored.count()
    stats = out.agg(F.count(F.lit(1)), F.countDistinct("order_uid"), F.min("order_uid"),
                    F.max("order_uid"), F.min("product_id"), F.max("product_id"),
                    F.count("price"), F.min("order_time"), F.max("order_time")).first()
    assert tuple(stats[:4]) == (n, n, 0, n - 1)
    assert 1 <= stats[4] and stats[5] <= products and stats[6] == n
    lo, hi = stored.agg(F.min("order_time"), F.max("order_time")).first()
    assert lo <= stats[7] and stats[8] <= hi
    assert out.where(F.unix_micros("order_time") % 1000 != 0).count() == 0


def test_access_log_datagen_laws(spark, base):
    stored = spark.read.parquet(os.path.join(base, "server_logs.parquet"))
    out = generated.access_log_datagen(spark, base, seed=5)
    assert out.count() == stored.count()
    latest = stored.agg(F.max("log_time")).first()[0]
    first, last = out.agg(F.min("log_time"), F.max("log_time")).first()
    assert latest - dt.timedelta(seconds=15) <= first and last <= latest - dt.timedelta(seconds=5)
    for row in out.select("client_ip").distinct().limit(500).collect():
        assert ipaddress.ip_address(row["client_ip"]).is_global
    nulls = out.select([F.sum(F.col(c).isNull().cast("int")) for c in out.columns]).first()
    assert all(v == 0 for v in nulls)


def test_ingestion_stamps(spark, base):
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    out = streams.ingestion_time_stamp(spark, base)
    stored = spark.read.parquet(os.path.join(base, "order_events.parquet"))
    assert out.drop("processed_at").exceptAll(stored).count() == 0
    assert out.count() == stored.count()
    first, last = out.agg(F.min("processed_at"), F.max("processed_at")).first()
    assert started <= first and last <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def test_order_ages_are_days_to_today(spark, base):
    out = orders.order_age_days(spark, base)
    today = dt.datetime.now(dt.timezone.utc).date()
    stored = spark.read.parquet(os.path.join(base, "order_events.parquet")).select(
        "order_uid", F.to_date("order_time").alias("d"))
    row = out.join(stored, "order_uid").first()
    assert row["age_days"] == (today - row["d"]).days
