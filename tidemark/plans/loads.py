"""Tables that repeated or continuous loads keep right: the clean access log by day, and daily
sales that late orders correct."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.slices import SlicedTable
from tidemark.plans.common import tables
from tidemark.plans.logs import request_parts
from tidemark.session import run_dir, use_utc, with_settings
from tidemark.sources.tables import watch_pieces, write_by_time
from tidemark.streaming.runner import run_for_each_batch

# ---------------------------------------------------------------- access log by day

CLEAN_LOG_COLUMNS = ["log_day", "log_time", "client_ip", "userid", "method", "path", "query", "protocol",
                     "status", "size", "user_agent"]

ACCESS_LOG_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM server_logs),
p AS (SELECT *, string_split(request_line, ' ') AS r, trim(status_code, e' \\t\\n\\r') AS code FROM d)
SELECT CAST(log_time AS DATE) AS log_day, log_time, client_ip, NULLIF(userid, '-') AS userid, r[1] AS method,
       split_part(r[2], '?', 1) AS path, CASE WHEN strpos(r[2], '?') > 0 THEN substr(r[2], strpos(r[2], '?') + 1) END AS query,
       r[3] AS protocol, CAST(code AS INTEGER) AS status, size, user_agent
FROM p WHERE len(r) = 3 AND r[1] <> '' AND r[2] <> '' AND r[3] <> '' AND regexp_full_match(code, '[0-9][0-9][0-9]')
"""


def checked_requests(logs: DataFrame) -> DataFrame:
    """Every distinct log row split into typed fields, with the ``reason`` why it is malformed, if it is.

    Malformed rows keep their ``request_line`` and ``status_code`` as they came.
    """
    fields = request_parts(F.col("request_line"))
    code = F.trim("status_code", F.lit(" \t\n\r"))
    known = F.coalesce(code.rlike(r"\A[0-9]{3}\z"), F.lit(False))
    reason = F.when(~fields["well_formed"], "request_line").when(~known, "status_code")
    return logs.dropDuplicates().select(
        F.to_date("log_time").alias("log_day"), "log_time", "client_ip",
        F.when(F.col("userid") != "-", F.col("userid")).alias("userid"),
        *(fields[name].alias(name) for name in ("method", "path", "query", "protocol")),
        F.when(known, code).cast("int").alias("status"), "size", "user_agent", reason.alias("reason"),
        *(F.when(reason.isNotNull(), F.col(c)).alias(c) for c in ("request_line", "status_code")))


#: Log rows that a task compares with each other at most, about, to find repeated ones.
ROWS_PER_TASK = 150_000


class AccessLogTable:
    """The access log in ``folder``, divided by day; a load replaces the days that it holds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = SlicedTable(use_utc(spark), folder, (
            "log_time timestamp, client_ip string, userid string, method string, path string, query string, protocol string, "
            "status int, size int, user_agent string, reason string, request_line string, status_code string"), "log_day")

    def load(self, logs: DataFrame) -> None:
        """Load raw rows. A day arrives whole: what an earlier load had of it is replaced.

        The rows are shuffled once, into ranges of time. Copies of a row meet there, and a range
        covers few days, so it writes few files. A busy day takes several ranges. The number of
        ranges grows with the rows, so the memory of a task doesn't.
        """
        spark = self.rows.spark
        tasks = max(spark.sparkContext.defaultParallelism, -(-logs.count() // ROWS_PER_TASK))
        # Joined ranges would hold more rows than a task should compare.
        with with_settings(spark, {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            self.rows.write(checked_requests(logs.repartitionByRange("log_time", "client_ip")), self.rows.last_version() + 1)

    def clean(self) -> DataFrame:
        return self.rows.read().where("reason IS NULL").select(*CLEAN_LOG_COLUMNS)

    def rejects(self) -> DataFrame:
        """Malformed rows with their reason and their fields as they came."""
        return self.rows.read().where("reason IS NOT NULL").select(
            "log_day", "log_time", "client_ip", "userid", "request_line", "status_code", "size", "user_agent", "reason")


def access_log_load(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load the raw access log into a table by day and read the clean rows back."""
    (logs,) = tables(spark, base_dir, "server_logs")
    table = AccessLogTable(spark, folder or run_dir(spark, "access_log"))
    table.load(logs)
    return table.clean()


# ---------------------------------------------------------------- daily sales

DAILY_SALES_UPSERT_SQL = """
WITH o AS (SELECT DISTINCT order_uid, product_id, amount, price, order_time FROM order_events)
SELECT product_id, CAST(order_time AS DATE) AS sale_day, COUNT(*) AS orders, CAST(SUM(amount) AS BIGINT) AS units,
       CAST(SUM(amount * price) AS DECIMAL(38, 2)) AS revenue
FROM o GROUP BY ALL
"""


class DailySales:
    """Orders, units and revenue per product and day, kept in ``folder``.

    Two tables by day are kept: the orders counted so far, which tell copies from new orders
    however far apart they arrive, and the totals. A batch of orders reads and rewrites only the
    days of its own orders. Merging a batch again under its number changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.counted = SlicedTable(spark, f"{folder}/orders", "order_uid long, product_id long, amount int, price decimal(32,2)", "sale_day")
        self.totals = SlicedTable(spark, f"{folder}/totals", "product_id long, orders long, units long, revenue decimal(38,2)", "sale_day")

    def merge(self, batch: DataFrame, number: int) -> None:
        orders = batch.withColumn("sale_day", F.to_date("order_time")).dropDuplicates(["order_uid"])
        days = [r[0] for r in orders.select("sale_day").distinct().collect()]
        # Merged in the tasks: the known orders grow with the table, so no copy of them goes through the driver.
        known = self.counted.read(days, before=number, every_version=True).select("order_uid").hint("merge")
        fresh = self.counted.write(orders.join(known, "order_uid", "left_anti").select(
            "order_uid", "product_id", "amount", "price", "sale_day"), number)
        added = fresh.select("product_id", F.lit(1).cast("long").alias("orders"), F.col("amount").cast("long").alias("units"),
                             (F.col("amount") * F.col("price")).cast("decimal(38,2)").alias("revenue"), "sale_day")
        touched = [r[0] for r in fresh.select("sale_day").distinct().collect()]
        both = self.totals.read(touched, before=number).unionByName(added)
        self.totals.write(both.groupBy("product_id", "sale_day").agg(
            F.sum("orders").alias("orders"), F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue")), number)

    def read(self) -> DataFrame:
        return self.totals.read().select("product_id", "sale_day", "orders", "units", "revenue")


def follow_sales(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Merge a stream of orders into the daily sales in ``folder``, batch by batch, and read them.

    The stream's checkpoint lies in the same folder, so a stopped job goes on where it was.
    """
    sales = DailySales(spark, folder)
    merge: Callable[[DataFrame, int], None] = sales.merge
    run_for_each_batch(orders, merge, checkpoint=f"{folder}/checkpoint")
    return sales.read()


def daily_sales_upsert(spark: SparkSession, base_dir: str, folder: str | None = None, piece: str = "7 days") -> DataFrame:
    """Daily sales of the stored orders, which are replayed in pieces by arrival."""
    (orders,) = tables(spark, base_dir, "order_events")
    folder = folder or run_dir(spark, "daily_sales")
    for _ in write_by_time(orders, f"{folder}/arrivals", "ingest_time", piece):
        pass
    return follow_sales(spark, watch_pieces(orders, f"{folder}/arrivals", files_per_batch=1), folder)
