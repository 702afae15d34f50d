"""Shared helpers for the reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import use_utc
from tidemark.sources.tables import read_table

ORDER_COLUMNS = ["order_uid", "user_name", "product_id", "amount", "price", "order_time",
                 "ingest_time"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "list_price"]


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in a UTC session."""
    use_utc(spark)
    return [read_table(spark, base_dir, n) for n in names]


def utc_instant(text: str) -> dt.datetime:
    """Parse 'yyyy-MM-dd[ HH:mm:ss[.SSS]]' as a UTC instant."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def ts_lit(text: str) -> Column:
    """A timestamp literal in UTC; comparisons with it reach the Parquet reader."""
    return F.lit(utc_instant(text))


def dec(text: str) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(text))


def one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)
