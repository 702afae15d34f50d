"""The hourly report of units sold over 24 hours, with little open state, and what it drops.

A stream that keeps all windows of a day holds 24 open totals per product. Here the stream only
totals single hours; closed hours go to a table, and a window is added up from that table once,
when its last hour has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.windows import floor_to, micros, tumble
from tidemark.operators.hop import hop_aggregate
from tidemark.plans.common import tables
from tidemark.plans.orders import PRODUCT_DAY_HOP_SQL, late_arrivals
from tidemark.plans.streams import FILES_PER_BATCH, product_day_hop_frame
from tidemark.session import run_dir, use_utc, with_settings
from tidemark.sources.tables import stream_table, watch_pieces, write_by_time
from tidemark.streaming.runner import (changelog_writer, dropped_late, final_watermark, prepare_changelog,
                                       run_for_each_batch, run_to_files)

HOUR = to_micros("1 hour")
HOURS = 24  # of a window

PRODUCT_HOUR_PANES_STREAM_SQL = (
    "SELECT * FROM (" + PRODUCT_DAY_HOP_SQL + ") b\n"
    "WHERE hop_end <= (SELECT MAX(order_time) FROM order_events) - INTERVAL 1 SECOND")


def hour_totals(orders: DataFrame, delay: str = "1 second") -> DataFrame:
    """Orders and units per product and UTC hour, each given out once, when its hour has closed."""
    agg = (orders.withWatermark("order_time", delay).groupBy("product_id", tumble("order_time", size="1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("num"), F.sum("amount").alias("total_amount")))
    return agg.select("product_id", micros("w.end").alias("hour_end"), "num", F.col("total_amount").cast("long"))


class DayWindows:
    """Windows of 24 hours in ``folder``, added up from closed hours.

    Each batch of closed hours, and the end of a run, is a step. A step writes the windows that
    ended since the earlier steps, so a window is written once; a repeated step writes the same.
    """

    HOURS_SCHEMA = "product_id long, hour_end long, num long, total_amount long"
    OUT_SCHEMA = "product_id long, hop_start timestamp, hop_end timestamp, num long, total_amount long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for name, schema in (("hours", self.HOURS_SCHEMA), ("out", self.OUT_SCHEMA), ("ends", "until long")):
            prepare_changelog(spark, f"{folder}/{name}", schema)

    def _stored(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch_id long").parquet(f"{self.folder}/{name}")

    def add(self, closed: DataFrame, batch_id: int) -> None:
        """Take the hours that closed in a batch, and write the windows that end with them."""
        changelog_writer(f"{self.folder}/hours")(closed, batch_id)
        last = self._stored("hours", self.HOURS_SCHEMA).where(F.col("batch_id") == batch_id).agg(F.max("hour_end")).first()[0]
        if last is not None:
            self._close(last, 2 * batch_id)

    def finish(self, batch_id: int, watermark_us: int) -> None:
        """Write the windows up to the watermark; the last hours before it may have had no orders."""
        self._close(watermark_us // HOUR * HOUR, 2 * batch_id + 1)

    def _close(self, until: int, step: int) -> None:
        done = self._stored("ends", "until long").where(F.col("batch_id") < step).agg(F.max("until")).first()[0]
        hours = self._stored("hours", self.HOURS_SCHEMA).where((F.col("hour_end") <= until) & (F.col("batch_id") <= step // 2))
        first = F.col("hour_end")
        if done is not None:
            hours = hours.where(F.col("hour_end") > done - (HOURS - 1) * HOUR)
            first = F.greatest(first, F.lit(done + HOUR))
        last = F.least(F.col("hour_end") + (HOURS - 1) * HOUR, F.lit(until))
        windows = (hours.where(first <= last).withColumn("end", F.explode(F.sequence(first, last, F.lit(HOUR))))
                   .groupBy("product_id", "end").agg(F.sum("num").alias("num"), F.sum("total_amount").alias("total_amount")))
        changelog_writer(f"{self.folder}/out")(windows.select(
            "product_id", F.timestamp_micros(F.col("end") - HOURS * HOUR).alias("hop_start"),
            F.timestamp_micros("end").alias("hop_end"), "num", "total_amount"), step)
        ends = self.spark.createDataFrame([(max(until, done or until),)], "until long")
        changelog_writer(f"{self.folder}/ends")(ends, step)

    def read(self) -> DataFrame:
        return self._stored("out", self.OUT_SCHEMA).drop("batch_id")


def follow_day_windows(spark: SparkSession, orders: DataFrame, folder: str, delay: str = "1 second") -> DataFrame:
    """Run the report over a stream of orders until its input ends, and read all windows so far.

    An order may come late for its hour and is then missing from all 24 windows, never from some.
    The checkpoint lies in ``folder``, so a stopped job goes on where it was.
    """
    windows = DayWindows(spark, folder)
    reports = run_for_each_batch(hour_totals(orders, delay), windows.add, checkpoint=f"{folder}/checkpoint")
    if mark := final_watermark(reports):
        windows.finish(mark[0], int(mark[1].timestamp() * 1000) * 1000)
    return windows.read()


def product_hour_panes_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    orders = stream_table(use_utc(spark), base_dir, "order_events", files_per_batch)
    return follow_day_windows(spark, orders, folder or run_dir(spark, "product_hour_panes_stream"))


# ---------------------------------------------------------------- what the watermark drops

#: A run takes its new input in one batch and adds none without data. A row is late by the watermark
#: at which its batch begins, not by that of the batch before.
ONE_BATCH = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
             "spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _count_by_end(late: DataFrame) -> DataFrame:
    """For each window, the rows of ``late`` for which it had ended by their ``watermark``."""
    hours = late.groupBy((floor_to(micros("order_time"), HOUR) + HOUR).alias("first"),
                         floor_to(micros("watermark"), HOUR).alias("mark")).count()
    last = F.least(F.col("first") + (HOURS - 1) * HOUR, F.col("mark"))
    ends = hours.where(F.col("first") <= last).select(F.explode(F.sequence("first", last, F.lit(HOUR))).alias("end"), "count")
    return ends.groupBy(F.timestamp_micros("end").alias("hop_end")).agg(F.sum("count").alias("late_estimate"))


def watermark_drops(spark: SparkSession, orders: DataFrame, folder: str, piece: str = "1 day",
                    delay: str = "1 second") -> tuple[DataFrame, DataFrame]:
    """How many orders the streaming 24-hour report drops as late, per window and per piece.

    Stored orders are replayed in pieces by arrival, and the watermark advances between them.
    The first table has, for each window that ended, its stored rows, those missing from the
    report, and the estimate from arrival times alone. The second has the stream's own count of
    dropped rows and its watermark for every piece.
    """
    watched = watch_pieces(orders, f"{folder}/arrivals")
    frame, starts, drops, marks = product_day_hop_frame(watched, delay), [], [], []

    def take_piece() -> None:
        reports = run_to_files(frame, sink=f"{folder}/out", checkpoint=f"{folder}/checkpoint")
        mark = final_watermark(reports)
        drops.append(dropped_late(reports))
        marks.append(mark and mark[1])

    with with_settings(spark, ONE_BATCH):
        for start in write_by_time(orders, f"{folder}/arrivals", "ingest_time", piece):
            starts.append(start)
            take_piece()
        if starts:  # a last piece without rows lets the windows end that the others closed
            orders.limit(0).write.mode("append").parquet(f"{folder}/arrivals/end")
            take_piece()
    # A run begins at the watermark that the piece before it has reached.
    pieces = list(zip(starts, drops, marks[1:]))
    schema = "piece_us long, dropped long, watermark timestamp"
    spark.createDataFrame(pieces, schema).write.mode("append").parquet(f"{folder}/pieces")
    stored = hop_aggregate(orders, "order_time", slide="1 hour", size="1 day", keys=[], aggs={"rows_in": ("rows", None)},
                           start_name="hop_start", end_name="hop_end")
    last = orders.agg(F.max(micros("order_time"))).first()[0]
    ended = stored.where(micros("hop_end") <= F.lit((last or 0) - to_micros(delay)))
    counted = (spark.read.schema(frame.schema).parquet(f"{folder}/out") if pieces else spark.createDataFrame([], frame.schema))
    counted = counted.groupBy("hop_end").agg(F.sum("num").alias("counted"))
    windows = ended.join(counted, "hop_end", "left").join(_count_by_end(late_arrivals(orders, delay)), "hop_end", "left").select(
        "hop_start", "hop_end", F.col("rows_in").cast("long"),
        (F.col("rows_in") - F.coalesce("counted", F.lit(0))).cast("long").alias("rows_dropped"),
        F.coalesce("late_estimate", F.lit(0)).cast("long").alias("late_estimate"))
    return windows, spark.read.schema(schema).parquet(f"{folder}/pieces")


def watermark_drop_counts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Orders that the streaming 24-hour report drops, per window, with one piece for each day of arrival."""
    (orders,) = tables(spark, base_dir, "order_events")
    return watermark_drops(spark, orders, folder or run_dir(spark, "watermark_drops"))[0]
