"""Reports over free text (``text_lines``) and readings (``timed_values``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import blank_tokens, word_pieces
from tidemark.plans.common import tables

WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))),
                                               '[^A-Za-z0-9_]+')) AS word FROM text_lines)
SELECT word, COUNT(*) AS num FROM w WHERE word <> '' GROUP BY word
"""


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each word: lower-cased pieces between runs of non-word characters.

    Frequent words are combined map-side before the shuffle, so their counts move as one
    row per task.
    """
    words = lines.select(F.explode(word_pieces(F.col(line_col))).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("num"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = tables(spark, base_dir, "text_lines")
    return count_words(lines)


LINE_TOKENS_UNNEST_SQL = """
SELECT line_id, CAST(generate_subscripts(string_split(line, ' '), 1) AS INTEGER) AS pos,
       unnest(string_split(line, ' ')) AS token
FROM text_lines WHERE line IS NOT NULL
"""


def line_tokens_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """UNNEST of each line's array of space-separated tokens, with 1-based positions."""
    (lines,) = tables(spark, base_dir, "text_lines")
    return lines.select("line_id", F.posexplode(blank_tokens(F.col("line"))).alias("pos", "token")) \
        .select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "token")


READING_POWERS_SQL = """
SELECT t, v, POWER(v, 2) AS v_squared, POWER(v, 3) AS v_cubed FROM timed_values
"""


def reading_powers(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = tables(spark, base_dir, "timed_values")
    return readings.select("t", "v", F.pow("v", 2).alias("v_squared"), F.pow("v", 3).alias("v_cubed"))


READING_HOURLY_FILLED_SQL = """
WITH known AS (SELECT name, t // 3600000 AS hour, v FROM timed_values WHERE v IS NOT NULL AND t IS NOT NULL),
hourly AS (SELECT name, hour, COUNT(*) AS readings, AVG(v) AS avg_v FROM known GROUP BY name, hour),
grid AS (SELECT name, unnest(range(MIN(hour), (SELECT MAX(hour) FROM known) + 1)) AS hour FROM hourly GROUP BY name)
SELECT g.name, to_timestamp(g.hour * 3600.0) AS hour_start, COALESCE(readings, 0) AS readings,
       LAST_VALUE(avg_v IGNORE NULLS) OVER (PARTITION BY g.name ORDER BY g.hour) AS avg_v, readings IS NULL AS filled
FROM grid g LEFT JOIN hourly h ON g.name IS NOT DISTINCT FROM h.name AND g.hour = h.hour
"""


def filled_hours(readings: DataFrame) -> DataFrame:
    """A gapless hourly series per source; silent hours carry the last known average.

    Readings are combined to one row per source and hour before anything is ordered. Each
    such row then stands for all hours up to the source's next one, or up to the last hour
    of any source. Unknown readings are left out; a NULL name is a source of its own.
    """
    hour = F.floor(F.col("t") / F.lit(3_600_000)).alias("hour")
    hourly = (readings.where(F.col("v").isNotNull() & F.col("t").isNotNull()).groupBy("name", hour)
              .agg(F.count("*").alias("readings"), F.avg("v").alias("avg_v")))
    last = readings.where(F.col("v").isNotNull()).agg(F.max(hour)).first()[0]
    following = F.lead("hour").over(Window.partitionBy("name").orderBy("hour"))
    until = F.coalesce(following - 1, F.lit(last).cast("long"))
    spread = hourly.withColumn("until", until).withColumn("at", F.explode(F.sequence("hour", "until")))
    filled = F.col("at") > F.col("hour")
    return spread.select("name", F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"),
                         F.when(filled, F.lit(0)).otherwise(F.col("readings")).cast("long").alias("readings"),
                         "avg_v", filled.alias("filled"))


def reading_hourly_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly averages of every source without gaps, for charts and comparisons."""
    (readings,) = tables(spark, base_dir, "timed_values")
    return filled_hours(readings)
