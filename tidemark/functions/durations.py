"""Durations given as text such as '24 hours' or '500 milliseconds'."""

from __future__ import annotations

import datetime as dt
import re

# Microseconds per unit, singular and plural spellings.
UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

_PART = re.compile(r"\s*(\d+)\s*([a-z]+)\s*", re.IGNORECASE)


def to_micros(duration: str | dt.timedelta | int) -> int:
    """Length of a duration in microseconds. An int is taken as microseconds already.

    Months and years are refused: they have no fixed length, so a window over them
    could not be aligned to the epoch.
    """
    if isinstance(duration, int):
        return duration
    if isinstance(duration, dt.timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    total, pos = 0, 0
    text = duration.strip()
    while pos < len(text):
        match = _PART.match(text, pos)
        if not match or match.end() == pos:
            raise ValueError(f"cannot read duration {duration!r}")
        unit = match.group(2).lower()
        if unit not in UNIT_MICROS and unit.endswith("s"):
            unit = unit[:-1]
        if unit not in UNIT_MICROS:
            raise ValueError(f"unit {unit!r} of {duration!r} has no fixed length")
        total += int(match.group(1)) * UNIT_MICROS[unit]
        pos = match.end()
    if total <= 0:
        raise ValueError(f"duration {duration!r} must be positive")
    return total


def spark_interval(micros: int) -> str:
    """The duration as text Spark's window functions accept."""
    return f"{micros} microseconds"
