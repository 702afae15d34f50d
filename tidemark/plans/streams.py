"""Streaming jobs: the stored tables replayed as streams, run to the end of their input.

Each job has a transformation on a streaming DataFrame (usable on any source, such as
Kafka or a landing folder) and a ``(spark, base_dir)`` runner that replays the stored
table, writes the result to a sink with a checkpoint under the shared folder and reads
the sink back. Passing the same ``folder`` again resumes from the checkpoint: rows or
windows already written are not written again, and new input is picked up.

Windowed jobs run in append mode under a watermark (highest event time seen minus the
allowed delay): a window is written once, when the watermark passes its end, and rows
arriving after that are dropped for that window. Windows still open when the input ends
are not written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.patterns import similar_to, status_in_class
from tidemark.functions.text import word_pieces
from tidemark.functions.windows import from_epoch_millis, hop, session, tumble
from tidemark.operators.sinks import declare_table, print_rows
from tidemark.plans import logs as _logs
from tidemark.plans import orders as _orders
from tidemark.plans import scores as _scores
from tidemark.plans import text as _text
from tidemark.session import run_dir, use_utc
from tidemark.sources import score_feed
from tidemark.sources.tables import stream_table
from tidemark.streaming.runner import (changelog_writer, latest_per_key, prepare_changelog,
                                       run_for_each_batch, run_to_files, run_to_table)


#: Files that a micro-batch takes at most; every file is read, in as many batches as needed.
FILES_PER_BATCH = 256


def _replay(spark: SparkSession, base_dir: str, name: str, files_per_batch: int) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, base_dir, name, files_per_batch)


def _run(spark: SparkSession, frame: DataFrame, purpose: str, folder: str | None,
         mode: str = "append") -> DataFrame:
    folder = folder or run_dir(spark, purpose)
    run_to_files(frame, sink=f"{folder}/out", checkpoint=f"{folder}/checkpoint", mode=mode)
    return spark.read.schema(frame.schema).parquet(f"{folder}/out")


# ---------------------------------------------------------------- windowed aggregates

def daily_user_amount_stream(orders: DataFrame, delay: str = "1 second") -> DataFrame:
    """Each user's units per UTC day, emitted once the watermark passes the day's end."""
    agg = (orders.withWatermark("order_time", delay)
           .groupBy(tumble("order_time", size="1 day").alias("w"), "user_name")
           .agg(F.sum("amount").alias("total_amount")))
    return agg.select("user_name", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), F.col("total_amount").cast("long"))


def user_daily_tumble_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = daily_user_amount_stream(_replay(spark, base_dir, "order_events", files_per_batch))
    return _run(spark, frame, "user_daily_tumble_stream", folder)


def product_day_hop_frame(orders: DataFrame, delay: str = "1 second") -> DataFrame:
    """Units per product over one-day windows starting every hour, under a watermark."""
    agg = (orders.withWatermark("order_time", delay)
           .groupBy("product_id", hop("order_time", slide="1 hour", size="1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("num"), F.sum("amount").alias("total_amount")))
    return agg.select("product_id", F.col("w.start").alias("hop_start"), F.col("w.end").alias("hop_end"),
                      "num", F.col("total_amount").cast("long"))


def product_day_hop_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = product_day_hop_frame(_replay(spark, base_dir, "order_events", files_per_batch))
    return _run(spark, frame, "product_day_hop_stream", folder)


def user_sessions_frame(orders: DataFrame, gap: str = "12 hours", delay: str = "1 second") -> DataFrame:
    """Per-user sessions merged across micro-batches; a session is written once the
    watermark passes its end (last order plus the gap)."""
    agg = (orders.withWatermark("order_time", delay)
           .groupBy(session("order_time", gap=gap).alias("s"), "user_name")
           .agg(F.count(F.lit(1)).alias("num"), F.sum("amount").alias("total_amount")))
    return agg.select("user_name", F.col("s.start").alias("session_start"),
                      F.col("s.end").alias("session_end"), "num", F.col("total_amount").cast("long"))


def user_session_12h_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = user_sessions_frame(_replay(spark, base_dir, "order_events", files_per_batch))
    return _run(spark, frame, "user_session_12h_stream", folder)


def hourly_status_frame(logs: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Requests and 4xx/5xx counts per UTC hour of log_time, under a watermark."""
    code = F.col("status_code")
    agg = (logs.withWatermark("log_time", delay)
           .groupBy(tumble("log_time", size="1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(status_in_class(code, "4")).alias("client_errors"),
                F.count_if(status_in_class(code, "5")).alias("server_errors")))
    return agg.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                      "requests", "client_errors", "server_errors")


def hourly_status_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = hourly_status_frame(_replay(spark, base_dir, "server_logs", files_per_batch))
    return _run(spark, frame, "hourly_status_stream", folder)


def score_hop_frame(lines: DataFrame, delay: str = "1 second") -> DataFrame:
    """Parse the line stream with the fixed schema, take send time as event time, and count
    and sum scores per player in 2 s windows sliding every second."""
    records = score_feed.valid_records(lines, keep=[from_epoch_millis("emit_ms").alias("event_time")])
    agg = (records.withWatermark("event_time", delay)
           .groupBy(hop("event_time", slide="1 second", size="2 seconds").alias("w"), "player")
           .agg(F.count(F.lit(1)).alias("num"), F.sum("scores").alias("total")))
    return agg.select(F.col("w.start").alias("hop_start"), F.col("w.end").alias("hop_end"),
                      "player", "num", "total")


def score_stream_hop(spark: SparkSession, base_dir: str, folder: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = score_hop_frame(_replay(spark, base_dir, "score_lines", files_per_batch))
    return _run(spark, frame, "score_stream_hop", folder)


def value_hop_frame(readings: DataFrame) -> DataFrame:
    """Sum of readings in 10 s windows every 5 s, with no key. Times arrive in ascending
    order, so the watermark trails the highest time by 1 ms and equal times are never late."""
    timed = readings.withColumn("event_time", from_epoch_millis("t"))
    agg = (timed.withWatermark("event_time", "1 millisecond")
           .groupBy(hop("event_time", slide="5 seconds", size="10 seconds").alias("w"))
           .agg(F.sum("v").alias("total")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("total").cast("long"))


def value_hop_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = value_hop_frame(_replay(spark, base_dir, "timed_values", files_per_batch))
    return _run(spark, frame, "value_hop_stream", folder)


# ---------------------------------------------------------------- row-by-row streams

CLIENT_ERROR_COLUMNS = "log_time TIMESTAMP, request_line STRING, status_code STRING, size INT"


def client_error_rows(logs: DataFrame) -> DataFrame:
    """Requests whose whole status code is 4 and two ASCII digits (SIMILAR TO '4[0-9][0-9]')."""
    return (logs.where(similar_to(F.col("status_code"), "4[0-9][0-9]"))
            .select("log_time", "request_line", "status_code", "size"))


def copy_client_errors(spark: SparkSession, logs: DataFrame, *, table: str, checkpoint: str) -> DataFrame:
    """Continuously append client-error rows of a log stream to ``table``, then read it."""
    run_to_table(client_error_rows(logs), table=table, checkpoint=checkpoint)
    return spark.table(table)


def errors_table(spark: SparkSession, folder: str, columns: str = CLIENT_ERROR_COLUMNS) -> str:
    """Declare the table ``client_errors`` with its rows in ``folder``, and return its full name."""
    # One schema per job folder, so a rerun with the same folder finds its table again.
    schema = "errors_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS spark_catalog.{schema} LOCATION '{folder}/warehouse'")
    table = f"spark_catalog.{schema}.client_errors"
    if not spark.catalog.tableExists(table):
        # With its place named, a new application finds the rows that earlier ones wrote.
        declare_table(spark, table, columns, using="parquet", location=f"{folder}/rows")
    return table


def client_errors_insert(spark: SparkSession, base_dir: str, folder: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Declare ``client_errors`` (in a schema of its own for this run) and stream into it."""
    folder = folder or run_dir(spark, "client_errors_insert")
    return copy_client_errors(spark, _replay(spark, base_dir, "server_logs", files_per_batch),
                              table=errors_table(spark, folder), checkpoint=f"{folder}/checkpoint")


def collection_stream_echo(spark: SparkSession, base_dir: str, folder: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH,
                           label: str | None = None) -> DataFrame:
    """Pass every line through unchanged, printing it from the executor that holds it and
    keeping a copy per micro-batch (rewritten, not appended, if the batch is replayed)."""
    folder = folder or run_dir(spark, "collection_stream_echo")
    frame = _replay(spark, base_dir, "text_lines", files_per_batch).select(F.col("line").alias("value"))
    prepare_changelog(spark, f"{folder}/out", "value string")
    keep = changelog_writer(f"{folder}/out")

    def handle(batch: DataFrame, batch_id: int) -> None:
        print_rows(batch, label)
        keep(batch, batch_id)

    run_for_each_batch(frame, handle, checkpoint=f"{folder}/checkpoint")
    return spark.read.schema("value string, batch_id long").parquet(f"{folder}/out").select("value")


def ingestion_time_stamp(spark: SparkSession, base_dir: str, folder: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each order row stamped with the processing time of its micro-batch."""
    frame = _replay(spark, base_dir, "order_events", files_per_batch).withColumn("processed_at", F.current_timestamp())
    return _run(spark, frame, "ingestion_time_stamp", folder)


def log_dedup_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each distinct log row once, however far apart its copies arrive. Without a
    watermark the state keeps one entry per distinct row (RocksDB holds it on disk)."""
    logs = _replay(spark, base_dir, "server_logs", files_per_batch)
    return _run(spark, logs.dropDuplicates(logs.columns), "log_dedup_stream", folder)


def redelivery_dedup_frame(orders: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop re-delivered orders (same order number) that arrive within ``delay`` of the
    first copy, by arrival time. The state keeps an order number only until the
    watermark passes its first arrival plus ``delay``, so it stays bounded. A row that is
    read when the watermark has passed its arrival time is dropped, even a first copy;
    rows read in order of arrival never are."""
    return orders.withWatermark("ingest_time", delay).dropDuplicatesWithinWatermark(["order_uid"])


def order_redelivery_dedup_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    frame = redelivery_dedup_frame(_replay(spark, base_dir, "order_events", files_per_batch))
    return _run(spark, frame, "order_redelivery_dedup_stream", folder)


def word_count_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running word counts without windows, updated every micro-batch.

    Each batch's updated counts are written to a changelog keyed by batch id; the final
    table is each word's count from its latest batch.
    """
    folder = folder or run_dir(spark, "word_count_stream")
    lines = _replay(spark, base_dir, "text_lines", files_per_batch)
    words = lines.select(F.explode(word_pieces(F.col("line"))).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("num"))
    prepare_changelog(spark, f"{folder}/out", "word string, num long")
    run_for_each_batch(counts, changelog_writer(f"{folder}/out"), checkpoint=f"{folder}/checkpoint",
                       mode="update")
    return latest_per_key(spark, f"{folder}/out", ["word"], ["num"], "word string, num long")


# ---------------------------------------------------------------- statements of the results
#
# When the whole stored table arrives in one micro-batch no row is late, and a windowed
# job's output is exactly the batch result restricted to windows that end at or before
# the final watermark. These statements say so for the single-file tables.


USER_DAILY_TUMBLE_STREAM_SQL = (
    "SELECT * FROM (" + _orders.USER_DAILY_TUMBLE_SQL + ") b\n"
    "WHERE window_end <= (SELECT MAX(order_time) FROM order_events) - INTERVAL 1 SECOND")

PRODUCT_DAY_HOP_STREAM_SQL = (
    "SELECT * FROM (" + _orders.PRODUCT_DAY_HOP_SQL + ") b\n"
    "WHERE hop_end <= (SELECT MAX(order_time) FROM order_events) - INTERVAL 1 SECOND")

USER_SESSION_12H_STREAM_SQL = (
    "SELECT user_name, session_start, session_end, num, total_amount FROM ("
    + _orders.USER_SESSION_12H_SQL + ") b\n"
    "WHERE session_end <= (SELECT MAX(order_time) FROM order_events) - INTERVAL 1 SECOND")

HOURLY_STATUS_STREAM_SQL = (
    "SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, requests, client_errors, server_errors\n"
    "FROM (" + _logs.HOURLY_STATUS_COUNTS_SQL + ") b\n"
    "WHERE hour_start + INTERVAL 1 HOUR <= (SELECT MAX(log_time) FROM server_logs) - INTERVAL 1 MINUTE")

SCORE_STREAM_HOP_SQL = (
    _scores.SCORE_HOP_BATCH_SQL.replace('AS "hopStart"', "AS hop_start").replace(
        'AS "hopEnd"', "AS hop_end")
    .replace("FROM w GROUP BY hop_start, player",
             "FROM w GROUP BY hop_start, player\n"
             "HAVING hop_start + INTERVAL 2 SECOND <= "
             "(SELECT to_timestamp(MAX(emit_ms) / 1000.0) FROM valid) - INTERVAL 1 SECOND"))

VALUE_HOP_STREAM_SQL = """
WITH w AS (SELECT v, to_timestamp(CAST(t // 5000 * 5 - 5 * i AS DOUBLE)) AS window_start
           FROM timed_values, range(2) r(i))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(SUM(v) AS BIGINT) AS total
FROM w GROUP BY window_start
HAVING window_start + INTERVAL 10 SECOND
       <= (SELECT to_timestamp(MAX(t) / 1000.0) FROM timed_values) - INTERVAL 1 MILLISECOND
"""

CLIENT_ERRORS_INSERT_SQL = """
SELECT log_time, request_line, status_code, size FROM server_logs
WHERE regexp_full_match(status_code, '4[0-9][0-9]')
"""

COLLECTION_STREAM_ECHO_SQL = "SELECT line AS value FROM text_lines"

LOG_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM server_logs"

WORD_COUNT_STREAM_SQL = _text.WORD_COUNT_SQL

ORDER_REDELIVERY_DEDUP_STREAM_SQL = _orders.ORDER_REDELIVERY_DEDUP_SQL
