"""Customers who stopped ordering, reported while the order stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.windows import micros
from tidemark.operators.sessions import session_aggregate
from tidemark.operators.slices import SlicedTable
from tidemark.plans.common import tables
from tidemark.plans.customers import customer_of
from tidemark.session import run_dir, use_utc
from tidemark.sources.tables import watch_pieces, write_by_time
from tidemark.streaming.runner import run_for_each_batch

LAPSED_CUSTOMERS_STREAM_SQL = """
WITH o AS (SELECT DISTINCT lower(trim(user_name, ' ')) AS customer, order_time FROM order_events WHERE user_name IS NOT NULL),
n AS (SELECT customer, order_time AS last_order, LEAD(order_time) OVER (PARTITION BY customer ORDER BY order_time) AS returned FROM o)
SELECT * FROM n
WHERE COALESCE(returned, (SELECT MAX(order_time) FROM order_events)) > last_order + INTERVAL 7 DAY
"""


class Lapses:
    """Who stopped ordering for longer than ``silence``, kept in ``folder``.

    The table holds each customer's active spells, which are runs of orders at most ``silence``
    apart, and when the customer returned after each. A late order may extend, join or add
    spells, which corrects or withdraws the lapses between them. Customers are divided into
    ``buckets``, and a batch rewrites only those of its own customers; their number and
    ``silence`` must stay the same for a folder. Merging a batch again under its number changes
    nothing. Orders without a customer form spells of their own, as they tell the time too.
    """

    def __init__(self, spark: SparkSession, folder: str, silence: str = "7 days", buckets: int = 16):
        self.silence, self.buckets = to_micros(silence), buckets
        self.spells = SlicedTable(use_utc(spark), folder, "customer string, first_order timestamp, last_order timestamp, returned timestamp", "bucket", "int")

    def merge(self, batch: DataFrame, number: int) -> None:
        customer = customer_of("user_name")
        orders = batch.select(customer.alias("customer"), F.pmod(F.xxhash64(customer), F.lit(self.buckets)).cast("int").alias("bucket"), "order_time")
        fresh = session_aggregate(orders, "order_time", gap=self.silence, keys=["customer", "bucket"], aggs={}, start_name="first_order")
        fresh = fresh.withColumn("last_order", F.timestamp_micros(micros("session_end") - self.silence)).drop("session_end")
        touched = [r[0] for r in orders.select("bucket").distinct().collect()]
        both = self.spells.read(touched, before=number).drop("returned").unionByName(fresh)
        by_customer = Window.partitionBy("customer", "bucket").orderBy("first_order")
        reached = F.max("last_order").over(by_customer.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(micros("first_order") - micros(reached) > self.silence, F.lit(True))
        spells = (both.withColumn("spell", F.sum(apart.cast("int")).over(by_customer.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy("customer", "bucket", "spell").agg(F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))
                  .withColumn("returned", F.lead("first_order").over(by_customer)))
        self.spells.write(spells.select("customer", "first_order", "last_order", "returned", "bucket").hint("rebalance", "bucket"), number)

    def read(self) -> DataFrame:
        """Every lapse so far; ``returned`` is NULL while the customer stays away."""
        spells = self.spells.read()
        latest = spells.agg(F.max(micros("last_order"))).first()[0]
        gone = micros("last_order") < F.lit(latest).cast("long") - self.silence
        return spells.where(F.col("customer").isNotNull() & (F.col("returned").isNotNull() | gone)).select("customer", "last_order", "returned")


def follow_lapses(spark: SparkSession, orders: DataFrame, folder: str, silence: str = "7 days") -> DataFrame:
    """Merge a stream of orders into the lapses in ``folder``, batch by batch, and read them.

    The stream's checkpoint lies in the same folder, so a stopped job goes on where it was.
    """
    lapses = Lapses(spark, f"{folder}/lapses", silence)
    run_for_each_batch(orders, lapses.merge, checkpoint=f"{folder}/checkpoint")
    return lapses.read()


def lapsed_customers_stream(spark: SparkSession, base_dir: str, folder: str | None = None, piece: str = "7 days") -> DataFrame:
    """Lapses in the stored orders, which are replayed in pieces by arrival."""
    (orders,) = tables(spark, base_dir, "order_events")
    folder = folder or run_dir(spark, "lapses")
    for _ in write_by_time(orders, f"{folder}/arrivals", "ingest_time", piece):
        pass
    return follow_lapses(spark, watch_pieces(orders, f"{folder}/arrivals", files_per_batch=1), folder)
