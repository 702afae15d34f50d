"""Session windows per key, computed in two passes so a hot key never sits in one task.

A session is a run of rows whose consecutive times are at most ``gap`` apart. Pass one
groups rows by key and chunk, where a chunk is a ``gap``-long slice of time aligned to
the epoch: any two rows of one chunk are less than ``gap`` apart, so each (key, chunk)
belongs to a single session and reduces to one summary row (first time, last time and
partial aggregates), combined map-side before the shuffle. Pass two orders the chunk
summaries of each key, starts a new session where the distance from the previous
chunk's last time to this chunk's first time exceeds ``gap``, and merges the summaries
of each session. A key has at most one summary per chunk, however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.windows import floor_to, micros
from tidemark.operators import aggspec


def session_aggregate(df: DataFrame, time_col: str, *, gap, keys: list[str],
                      aggs: dict[str, tuple[str, str | None]],
                      start_name: str = "session_start",
                      end_name: str = "session_end") -> DataFrame:
    """One row per key and session: start (first time), end (last time + gap), aggregates.

    Rows exactly ``gap`` apart share a session. NULL keys form one key each; rows with a
    NULL time are left out.
    """
    aggspec.check(aggs)
    gap_us = to_micros(gap)
    t, chunk, first, last = "__t", "__chunk", "__first", "__last"
    chunks = (df.where(F.col(time_col).isNotNull())
              .withColumn(t, micros(time_col))
              .withColumn(chunk, floor_to(F.col(t), gap_us))
              .groupBy(*keys, chunk)
              .agg(F.min(t).alias(first), F.max(t).alias(last),
                   *[aggspec.partial(n, k, c) for n, (k, c) in aggs.items()]))
    by_key = Window.partitionBy(*keys).orderBy(first)
    starts = F.coalesce(F.col(first) - F.lag(last).over(by_key) > F.lit(gap_us), F.lit(True))
    numbered = (chunks.withColumn("__new", starts.cast("int"))
                .withColumn("__sid", F.sum("__new").over(
                    by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    merged = (numbered.groupBy(*keys, "__sid")
              .agg(F.min(first).alias(first), F.max(last).alias(last),
                   *[aggspec.merge(n, k) for n, (k, _) in aggs.items()]))
    return merged.select(
        *keys,
        F.timestamp_micros(F.col(first)).alias(start_name),
        F.timestamp_micros(F.col(last) + F.lit(gap_us)).alias(end_name),
        *aggs.keys(),
    )
