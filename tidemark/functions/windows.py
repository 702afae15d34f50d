"""Group windows on event time: tumbling, hopping and session windows, and their rowtime.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch. ``hop`` takes its
slide and size as keyword arguments, since SQL dialects disagree on their order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.durations import spark_interval, to_micros


def tumble(time_col: Column | str, *, size) -> Column:
    """Fixed, non-overlapping windows of ``size``; a struct of ``start`` and ``end``."""
    return F.window(time_col, spark_interval(to_micros(size)))


def hop(time_col: Column | str, *, slide, size) -> Column:
    """Windows of ``size`` starting every ``slide``; a row falls in about size / slide of them.

    Only usable inside ``groupBy`` (Spark expands each row into its windows there).
    """
    slide_us, size_us = to_micros(slide), to_micros(size)
    if slide_us > size_us:
        raise ValueError("a hopping window's slide cannot exceed its size")
    return F.window(time_col, spark_interval(size_us), spark_interval(slide_us))


def session(time_col: Column | str, *, gap) -> Column:
    """Session windows: rows at most ``gap`` apart share a window; the end is last + gap."""
    return F.session_window(time_col, spark_interval(to_micros(gap)))


def rowtime(window_col: Column | str) -> Column:
    """Event time of a window result (its end minus one microsecond), to window it again."""
    return F.window_time(window_col)


def from_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, for streams that carry time as a number."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_to(micros_col: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above the value (also for times before 1970)."""
    return micros_col - F.pmod(micros_col, F.lit(step_us))
