"""How many different clients visit the site within a day, a week and a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.common import tables

VISITOR_REACH_DAILY_SQL = """
WITH v AS (SELECT DISTINCT client_ip, CAST(log_time AS DATE) AS day FROM server_logs),
f AS (SELECT client_ip, MIN(day) AS day FROM v GROUP BY client_ip),
d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT d.day AS visit_day, COUNT(DISTINCT CASE WHEN v.day = d.day THEN client_ip END) AS visitors,
       COUNT(DISTINCT CASE WHEN v.day > d.day - 7 THEN client_ip END) AS visitors_7d,
       COUNT(DISTINCT client_ip) AS visitors_30d, (SELECT COUNT(*) FROM f WHERE f.day = d.day) AS new_visitors
FROM d LEFT JOIN v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

REACH_DAYS = {"visitors": 1, "visitors_7d": 7, "visitors_30d": 30}


def visitor_reach(logs: DataFrame) -> DataFrame:
    """Different clients per UTC day and in the 7 and 30 days that end with it, and first visits.

    A client counts from a visit until the span is over or its next visit takes over. Each visit
    is therefore one step up and one down per span, whatever the span's length, and the steps of
    a day are added up before they are shuffled.
    """
    visits = logs.select("client_ip", F.to_date("log_time").alias("day")).distinct()
    by_client = Window.partitionBy("client_ip").orderBy("day")  # a client has at most one row a day
    visits = visits.select("day", F.lead("day").over(by_client).alias("next"),
                           F.lag("day").over(by_client).isNull().cast("long").alias("new"))

    def step(day: F.Column, changes: dict) -> F.Column:
        return F.struct(day.alias("visit_day"), *(F.lit(changes.get(c, 0)).cast("long").alias(c) for c in (*REACH_DAYS, "new_visitors")))

    ends = [step(F.least("next", F.date_add("day", days)), {name: -1}) for name, days in REACH_DAYS.items()]
    starts = step(F.col("day"), {**dict.fromkeys(REACH_DAYS, 1), "new_visitors": F.col("new")})
    names = [*REACH_DAYS, "new_visitors"]
    steps = visits.select(F.inline(F.array(starts, *ends))).groupBy("visit_day").agg(*(F.sum(c).alias(c) for c in names))
    span = logs.agg(F.to_date(F.min("log_time")).alias("first"), F.to_date(F.max("log_time")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("visit_day"))
    so_far = Window.orderBy("visit_day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.join(steps, "visit_day", "left").select(
        "visit_day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in REACH_DAYS),
        F.coalesce("new_visitors", F.lit(0)).alias("new_visitors"))


def visitor_reach_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return visitor_reach(logs)
