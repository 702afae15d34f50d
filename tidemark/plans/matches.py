"""Orders traced back to web requests, which share no key with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.windows import micros
from tidemark.operators.joins import band_join
from tidemark.plans.common import tables
from tidemark.plans.logs import request_parts

ORDER_CHECKOUT_MATCH_SQL = """
WITH o AS (SELECT DISTINCT order_uid, order_time FROM order_events),
p AS (SELECT *, string_split(request_line, ' ') AS r FROM server_logs),
c AS (SELECT DISTINCT client_ip, log_time FROM p
      WHERE len(r) = 3 AND r[1] <> '' AND r[3] <> '' AND split_part(r[2], '?', 1) = '/checkout')
SELECT o.order_uid, o.order_time, COUNT(DISTINCT client_ip) AS candidates,
       CASE WHEN COUNT(DISTINCT client_ip) = 1 THEN MIN(client_ip) END AS client_ip
FROM o LEFT JOIN c ON log_time BETWEEN order_time - INTERVAL 30 SECOND AND order_time
GROUP BY o.order_uid, o.order_time
"""


def checkout_candidates(orders: DataFrame, logs: DataFrame, lookback: str = "30 seconds") -> DataFrame:
    """For each order, how many clients called the checkout in the time just before it.

    ``client_ip`` names the client if there was only one. Copies of an order, and repeated log
    rows, count once.
    """
    orders = orders.select("order_uid", "order_time").dropDuplicates(["order_uid"])
    fields = request_parts(F.col("request_line"))
    checkouts = logs.where(fields["path"] == "/checkout").select("client_ip", "log_time").distinct()
    pairs = band_join(orders, checkouts, micros("order_time"), micros("log_time"), below=to_micros(lookback))
    found = pairs.groupBy("order_uid").agg(F.count_distinct("client_ip").alias("candidates"), F.min("client_ip").alias("client_ip"))
    return orders.join(found, "order_uid", "left").select(
        "order_uid", "order_time", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("client_ip")).alias("client_ip"))


def order_checkout_match(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, logs = tables(spark, base_dir, "order_events", "server_logs")
    return checkout_candidates(orders, logs)
