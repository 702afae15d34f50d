"""Seeded sampling with replacement, repeatable for any partitioning.

Rows are numbered densely 0..V-1 in the order of a unique column, without gathering
them in one task: sampled values split the rows into ranges of about equal size, the sizes
are summed into offsets (one small row per range), and a row's number is its range's offset
plus its rank inside the range. Draw d then takes row ``hash(seed, d) mod V``, so every draw
is uniform and independent of the others, and the draws are matched to rows by an
equi-join on the row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.generate import row_numbers


def even_ranges(df: DataFrame, order_col: str, count: int, out: str = "range_no") -> DataFrame:
    """Number ``count`` ranges of ``order_col`` with about as many rows each, however its values lie.

    The ranges end at sampled values. The rows are written once, so that all later steps see the
    same ranges.
    """
    spark = df.sparkSession
    if count == 1:
        return df.withColumn(out, F.lit(0))
    folder = run_dir(spark, "ranges")
    df.repartitionByRange(count, order_col).withColumn(out, F.spark_partition_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def dense_numbers(df: DataFrame, order_col: str, out: str = "row_no",
                  rows_per_bucket: int = 1_000_000) -> tuple[DataFrame, int]:
    """Number rows 0..V-1 by the unique column ``order_col``; returns (rows, V)."""
    total = df.count()
    if total == 0:
        return df.withColumn(out, F.lit(None).cast("long")).limit(0), 0
    keyed = even_ranges(df, order_col, -(-total // rows_per_bucket), "__bucket")
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__bucket", (F.sum("__size").over(
        Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"))
    ranked = keyed.withColumn("__rank", F.row_number().over(
        Window.partitionBy("__bucket").orderBy(order_col)))
    numbered = ranked.join(offsets, "__bucket").withColumn(
        out, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__rank") - 1)
    return numbered.drop("__bucket", "__rank", "__offset"), total


def sample_with_replacement(spark: SparkSession, df: DataFrame, n: int, *, seed: int,
                            order_col: str, draw_col: str = "draw") -> DataFrame:
    """``n`` rows drawn uniformly with replacement, one per draw number 0..n-1."""
    numbered, total = dense_numbers(df, order_col, out="__row_no")
    if total == 0:
        return numbered.select(F.lit(None).cast("long").alias(draw_col), *df.columns).limit(0)
    draws = row_numbers(spark, n).select(
        F.col("id").alias(draw_col),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), F.col("id")), F.lit(total)).alias("__row_no"))
    return draws.join(numbered, "__row_no").select(draw_col, *df.columns)
