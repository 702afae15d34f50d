"""Event-time analytics on Spark: windows, watermarks, sessions and relational reports.

Every job is a function from DataFrames to a DataFrame, so the same code serves a
batch table and a Structured Streaming source. ``tidemark.plans`` holds the ready-made
reports over the order, access-log, score-feed, reading and text tables; the other
subpackages hold the building blocks they share.
"""

from tidemark.session import build_session, use_utc, shared_dir, run_dir

__all__ = ["build_session", "use_utc", "shared_dir", "run_dir"]
