"""Jobs that generate, load or discard whole tables: seeded generators sized from the
stored tables, a declared table loaded by position, and a report run into a sink that
keeps nothing."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sinks import declare_table, discard_counting, insert_by_position
from tidemark.plans.common import tables
from tidemark.plans.orders import product_units_last_day
from tidemark.plans.streams import CLIENT_ERROR_COLUMNS, errors_table
from tidemark.session import run_dir
from tidemark.sources.generate import access_log_feed, generate_access_logs, generate_orders
from tidemark.streaming.runner import run_to_table

ORDER_TABLE_COLUMNS = ("order_uid BIGINT, product_id BIGINT, price DECIMAL(32,2), "
                       "order_time TIMESTAMP")


def order_datagen(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic order table as large as the stored order stream, written and read back.

    Size, product count and time span are measured on the stored tables with one
    aggregate each; the rows themselves come from ``generate_orders``.
    """
    orders, products = tables(spark, base_dir, "order_events", "products")
    stats = orders.agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.min("order_time")).alias("lo"),
                       F.unix_micros(F.max("order_time")).alias("hi")).first()
    product_count = products.count()
    n = int(stats["n"])
    start_ms = -(-int(stats["lo"] or 0) // 1000)
    span_ms = max(1, (int(stats["hi"] or 0) - start_ms * 1000) // 1000 + 1)
    rows = generate_orders(spark, n, seed=seed, product_count=product_count,
                           start_ms=start_ms, span_ms=span_ms)
    folder = run_dir(spark, "order_datagen")
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def access_log_datagen(spark: SparkSession, base_dir: str, seed: int = 42,
                       paths: list[str] | None = None, agents: list[str] | None = None) -> DataFrame:
    """Synthetic access-log rows, as many as the stored log, ending 5 s before its latest time."""
    (logs,) = tables(spark, base_dir, "server_logs")
    stats = logs.agg(F.count(F.lit(1)).alias("n"),
                     F.unix_micros(F.max("log_time")).alias("latest")).first()
    return generate_access_logs(spark, int(stats["n"]), seed=seed,
                                latest_us=int(stats["latest"] or 0), paths=paths, agents=agents)


def load_order_table(spark: SparkSession, orders: DataFrame, *, schema: str,
                     table: str = "order_table", location: str | None = None) -> DataFrame:
    """Declare ``spark_catalog.<schema>.<table>`` with the typed order columns (Parquet,
    zstd), append the orders to it by position and scan it back by its qualified name."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS spark_catalog.{schema}{loc}")
    qualified = f"spark_catalog.{schema}.{table}"
    declare_table(spark, qualified, ORDER_TABLE_COLUMNS, using="parquet",
                  options={"compression": "zstd"})
    insert_by_position(orders.select("order_uid", "product_id", "price", "order_time"), qualified)
    return spark.table(qualified)


ORDER_TABLE_LOAD_SQL = "SELECT order_uid, product_id, price, order_time FROM order_events"


def order_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    schema = f"orders_{uuid.uuid4().hex[:12]}"
    return load_order_table(spark, orders, schema=schema, location=run_dir(spark, schema))


HOP_DISCARD_COUNT_SQL = """
WITH hop AS (SELECT DISTINCT product_id, date_trunc('hour', order_time) - i * INTERVAL 1 HOUR AS s
             FROM order_events, range(24) r(i))
SELECT COUNT(*) AS rows_out FROM hop
"""


def hop_discard_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the hourly 24-hour product report into a discarding sink; one row: its size."""
    (orders,) = tables(spark, base_dir, "order_events")
    produced = discard_counting(product_units_last_day(orders), "rows_out")
    return spark.createDataFrame([(produced,)], "rows_out bigint")


FEED_BATCH_ROWS = 5_000_000


def insert_generated_errors(spark: SparkSession, folder: str, *, rows: int, seed: int, start_us: int,
                            rows_per_batch: int, paths: list[str] | None = None) -> DataFrame:
    """Follow an endless generated log until ``rows`` rows have arisen, and keep its client errors.

    The errors are appended to the table ``client_errors`` in ``folder``, whose checkpoint lets a
    later call go on where the last one stopped. Returns the table.
    """
    table = errors_table(spark, folder, f"row_no BIGINT, {CLIENT_ERROR_COLUMNS}")
    feed = access_log_feed(spark, seed=seed, start_us=start_us, rows_per_batch=rows_per_batch, paths=paths)
    errors = feed.where((F.col("row_no") < rows) & F.col("status_code").startswith("4"))
    made = 0
    while made < rows:  # each run takes one batch of a source that never ends
        reports = run_to_table(errors, table=table, checkpoint=f"{folder}/checkpoint")
        made = json.loads(reports[-1].json)["sources"][0]["endOffset"]["offset"]
    return spark.table(table)


def generated_errors_feed(spark: SparkSession, base_dir: str, folder: str | None = None, seed: int = 42,
                          paths: list[str] | None = None) -> DataFrame:
    """Client errors of a generated log with as many rows as the stored one, in three batches or more."""
    (logs,) = tables(spark, base_dir, "server_logs")
    count, start = logs.agg(F.count("*"), F.unix_micros(F.min("log_time"))).first()
    return insert_generated_errors(spark, folder or run_dir(spark, "generated_errors"), rows=count, seed=seed,
                                   start_us=start or 0, rows_per_batch=max(1, min(FEED_BATCH_ROWS, -(-count // 3))), paths=paths)
