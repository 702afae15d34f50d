"""Start streaming queries, wait for them to consume their input, and read the sink back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare_streams


def _finish(query) -> list:
    """Wait for the end of a query; returns the progress reports of its latest batches."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query.recentProgress


def final_watermark(reports: list) -> tuple[int, dt.datetime] | None:
    """Number and watermark of the last batch that had one, from a query's progress reports."""
    found = [(r.batchId, r.eventTime["watermark"]) for r in reports if (r.eventTime or {}).get("watermark")]
    return (found[-1][0], dt.datetime.fromisoformat(found[-1][1])) if found else None


def dropped_late(reports: list) -> int:
    """Late rows that a query dropped by its own count, in which rows that were added up before
    they reached the state are one."""
    return sum(operator.numRowsDroppedByWatermark for r in reports for operator in r.stateOperators)


def run_to_files(frame: DataFrame, *, sink: str, checkpoint: str, mode: str = "append",
                 fmt: str = "parquet", available_now: bool = True) -> list:
    """Write a stream to a file sink until all available input is consumed.

    The file sink commits each micro-batch through its own log, so with the checkpoint a
    restarted query resumes where it stopped and readers never see a batch twice. After
    the last data batch Spark runs one more batch without data, which advances the
    watermark and emits every window the final watermark has closed. Returns the query's
    latest progress reports.
    """
    prepare_streams(frame.sparkSession)
    writer = (frame.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(sink))


def run_to_table(frame: DataFrame, *, table: str, checkpoint: str) -> list:
    """Append a stream to an existing catalog table until the input is consumed. Returns the
    query's latest progress reports."""
    prepare_streams(frame.sparkSession)
    query = (frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(table))
    return _finish(query)


def run_for_each_batch(frame: DataFrame, handle: Callable[[DataFrame, int], None], *,
                       checkpoint: str, mode: str = "append") -> list:
    """Hand every micro-batch to ``handle(batch, batch_id)``; ``handle`` must be idempotent
    per batch id, since a batch is replayed after a failure. Returns the query's latest
    progress reports."""
    prepare_streams(frame.sparkSession)
    query = (frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    return _finish(query)


def prepare_changelog(spark: SparkSession, sink: str, schema: str) -> None:
    """Write an empty part before the stream starts, so the changelog can always be read,
    even when the stream never produced a batch."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sink}/batch_id=-1")


def changelog_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that stores each batch's updated rows under ``batch_id=<id>``.

    Re-running a batch overwrites only its own folder, so replays are idempotent.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return handle


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    """The final table of an update-mode changelog: each key's row from its latest batch."""
    log = spark.read.schema(f"{schema}, batch_id long").parquet(sink)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])
