"""Sinks: printing, discarding with a row count, and appending to a declared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _format_row(row, label: str | None) -> str:
    body = ",".join("" if v is None else str(v) for v in row)
    return f"{label}> {body}" if label else body


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print every row as ``label> v1,v2,...`` from the executors that hold it.

    Like a print sink on a cluster, each task writes its own rows to its own standard
    output; nothing is gathered on the driver.
    """
    prefix = f"{label}> " if label else ""

    # Self-contained, so executors need nothing of this package to run it.
    def emit(rows):
        for row in rows:
            print(prefix + ",".join("" if v is None else str(v) for v in row), flush=True)

    df.foreachPartition(emit)


def print_small(df: DataFrame, label: str | None = None) -> DataFrame:
    """Print every row of a small result (such as a top-k report) on the driver, in order.

    Returns the printed rows as a table, so the result is computed once.
    """
    rows = df.collect()
    for row in rows:
        print(_format_row(row, label), flush=True)
    return df.sparkSession.createDataFrame(rows, df.schema)


def discard_counting(df: DataFrame, name: str = "rows_out") -> int:
    """Run ``df`` into a sink that keeps nothing and return how many rows it produced."""
    observation = Observation(f"discard_{name}")
    counted = df.observe(observation, F.count(F.lit(1)).alias(name))
    counted.write.format("noop").mode("overwrite").save()
    return int(observation.get[name])


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by position (SQL INSERT INTO)."""
    df.write.insertInto(table)


def declare_table(spark: SparkSession, table: str, columns: str, *, using: str = "parquet",
                  options: dict[str, str] | None = None, location: str | None = None) -> None:
    """``CREATE TABLE table (columns) USING using OPTIONS (...) [LOCATION ...]``."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {using}{opts}{loc}")
