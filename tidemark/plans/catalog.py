"""Reports over the product catalog (``products``): aliases, literals and string functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import space_words, strip_spaces_left, strip_spaces_right
from tidemark.plans.common import tables

PRODUCT_ALIAS_RENAME_SQL = """
SELECT p.* FROM products AS p(pid, pname, pcategory, pprice)
"""


def product_alias_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """``SELECT p.* FROM products AS p (pid, pname, pcategory, pprice)``."""
    (products,) = tables(spark, base_dir, "products")
    return products.toDF("pid", "pname", "pcategory", "pprice").alias("p").select("p.*")


LITERAL_SELECT_SQL = """
SELECT CAST(6 * 7 AS INTEGER) AS answer, CAST(7 AS DOUBLE) / 2 AS half, 'ok' AS label,
       DATE '2025-03-01' AS day
"""


def literal_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constant expressions evaluated once. The catalog is only the row source; a global
    aggregate over it always yields exactly one row, even for an empty table."""
    (products,) = tables(spark, base_dir, "products")
    one = products.agg(F.count(F.lit(1)).alias("__rows"))
    return one.select((F.lit(6) * F.lit(7)).cast("int").alias("answer"),
                      (F.lit(7) / F.lit(2)).cast("double").alias("half"),
                      F.lit("ok").alias("label"),
                      F.lit(dt.date(2025, 3, 1)).alias("day"))


PRODUCT_NAME_TRIM_SQL = """
SELECT product_id, ltrim(product_name, ' ') AS left_trimmed, rtrim(product_name, ' ') AS right_trimmed
FROM products
"""


def product_name_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    (products,) = tables(spark, base_dir, "products")
    name = F.col("product_name")
    return products.select("product_id", strip_spaces_left(name).alias("left_trimmed"),
                           strip_spaces_right(name).alias("right_trimmed"))


PRODUCT_LABEL_SQL = """
SELECT product_id, product_name || ' / ' || category AS label FROM products
"""


def product_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """'name / category', untrimmed; NULL when either part is NULL."""
    (products,) = tables(spark, base_dir, "products")
    return products.select("product_id",
                           F.concat("product_name", F.lit(" / "), "category").alias("label"))


PRODUCT_NAME_WORDS_SQL = """
WITH w AS (SELECT product_id,
                  unnest(regexp_split_to_array(trim(product_name, ' '), ' +')) AS word,
                  generate_subscripts(regexp_split_to_array(trim(product_name, ' '), ' +'), 1) AS word_no
           FROM products WHERE trim(product_name, ' ') <> '')
SELECT product_id, CAST(word_no AS INTEGER) AS word_no, word FROM w
"""


def name_words(products: DataFrame) -> DataFrame:
    """One row per word of each name (runs of spaces separate words), numbered from 1.

    A flat map from one row to any number of rows, done with the built-in generator
    ``posexplode`` so it stays in the JVM.
    """
    words = products.select("product_id", F.posexplode(space_words(F.col("product_name")))
                            .alias("pos", "word"))
    return words.where(F.col("word") != "").select(
        "product_id", (F.col("pos") + 1).cast("int").alias("word_no"), "word")


def product_name_words(spark: SparkSession, base_dir: str) -> DataFrame:
    (products,) = tables(spark, base_dir, "products")
    return name_words(products)
