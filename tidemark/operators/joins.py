"""Joins of a large fact table to a dimension, planned so a hot key cannot stall a task.

Spark can broadcast a small dimension (it checks the size estimate at planning time and
the measured size under adaptive execution) and splits skewed partitions of an inner or
left outer join. It does neither for the preserved dimension side of a right or full
outer join. These helpers therefore build the outer joins from a left outer (or inner)
join of the facts plus an anti join that finds dimension rows with no fact; the anti
join runs against the distinct fact keys, which are combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.windows import floor_to


def _pairs(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str, how: str) -> DataFrame:
    return facts.join(dims, facts[fact_key] == dims[dim_key], how)


def unmatched_dims(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Dimension rows whose key no fact carries (NULL dimension keys never match)."""
    used = facts.select(F.col(fact_key).alias("__used")).where(F.col("__used").isNotNull()).distinct()
    return dims.join(used, dims[dim_key] == used["__used"], "left_anti")


def right_join(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """``facts RIGHT JOIN dims ON fact_key = dim_key``, with all columns of both sides."""
    matched = _pairs(facts, dims, fact_key, dim_key, "inner")
    lonely = unmatched_dims(facts, dims, fact_key, dim_key)
    return matched.unionByName(lonely, allowMissingColumns=True)


def full_join(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """``facts FULL JOIN dims ON fact_key = dim_key``: matched pairs once, each unmatched
    fact once with NULL dimension columns, each unmatched dimension row once."""
    matched = _pairs(facts, dims, fact_key, dim_key, "left")
    lonely = unmatched_dims(facts, dims, fact_key, dim_key)
    return matched.unionByName(lonely, allowMissingColumns=True)


def not_in(facts: DataFrame, fact_key: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows where ``fact_key NOT IN (SELECT value_col FROM values)`` is TRUE.

    Three-valued logic: an empty subquery keeps every row. Otherwise a NULL key is UNKNOWN and
    left out, and a NULL anywhere in the subquery makes every row UNKNOWN. Whether the subquery holds a NULL is settled first
    by a scan that stops at the first NULL (the IS NULL test reaches the Parquet reader);
    the rest is an ordinary anti join, which Spark broadcasts or shuffles by size, unlike
    the null-aware anti join Spark plans for NOT IN, which needs a broadcastable subquery.
    """
    if values.where(F.col(value_col).isNull()).limit(1).count() > 0:
        return facts.limit(0)
    if values.isEmpty():
        return facts
    return (facts.where(F.col(fact_key).isNotNull())
            .join(values, facts[fact_key] == values[value_col], "left_anti"))


def band_join(left: DataFrame, right: DataFrame, left_value: Column, right_value: Column, *, below: int,
              above: int = 0, bands_per_slice: int = 4) -> DataFrame:
    """Pairs of rows with ``left_value - below <= right_value <= left_value + above``, both whole numbers.

    No column need be equal. The number line is cut into slices a few bands wide, which serve as
    the key of an ordinary join, so either side may be large and Spark splits crowded slices. Only
    left rows whose band crosses the border of a slice are looked up in both. Rows with a NULL
    value match nothing.
    """
    width = max((below + above) * bands_per_slice, 1)
    first, last = floor_to(left_value - below, width), floor_to(left_value + above, width)
    asked = left.withColumns({"__value": left_value, "__slice": F.explode(F.sequence(first, last, F.lit(width)))})
    offered = right.withColumns({"__other": right_value, "__slice": floor_to(right_value, width)})
    near = (F.col("__other") >= F.col("__value") - below) & (F.col("__other") <= F.col("__value") + above)
    joined = asked.join(offered, (asked["__slice"] == offered["__slice"]) & near)
    return joined.drop("__value", "__other", "__slice")
