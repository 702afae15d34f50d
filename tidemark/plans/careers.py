"""Players' careers from the feed of season records, which resends and corrects its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import tables
from tidemark.plans.scores import ingest_score_feed
from tidemark.session import run_dir

PLAYER_CAREERS_SQL = r"""
WITH f AS (SELECT line_id, emit_ms, string_split(regexp_replace(line, '\r$', ''), ',') AS x FROM score_lines),
v AS (SELECT line_id, emit_ms, regexp_replace(x[1], '^' || chr(65279), '') AS season, trim(x[2], ' ') AS player, CAST(x[3] AS BIGINT) AS games,
             CAST(x[9] AS DOUBLE) AS score
      FROM f WHERE len(x) = 9 AND regexp_full_match(x[3], '[0-9]{1,4}') AND regexp_full_match(x[4], '-?[0-9]+')
        AND len(list_filter(x[5:9], lambda n: regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?'))) = 5),
s AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY season, player ORDER BY emit_ms DESC, line_id DESC) = 1)
SELECT player, COUNT(*) AS seasons, CAST(SUM(games) AS BIGINT) AS games, SUM(games * score ORDER BY season) AS points,
       CASE WHEN SUM(games) > 0 THEN SUM(games * score ORDER BY season) / SUM(games) END AS points_per_game, MAX(score) AS best
FROM s GROUP BY player
"""


def careers(records: DataFrame) -> DataFrame:
    """One summary per player of the valid ``records``, of which the last sent counts per season.

    Lines are reduced to one per season before they meet by player. Seasons are added up in
    their text order, so that equal input gives equal sums to the last digit.
    """
    seasons = records.groupBy(F.trim("player").alias("player"), F.regexp_replace("season", "^\uFEFF", "").alias("season")).agg(
        F.max_by(F.struct(F.col("play_num").cast("long").alias("games"), F.col("scores").alias("score")),
                 F.struct("event_ms", "line_id")).alias("last"))
    listed = seasons.groupBy("player").agg(
        F.count("*").alias("seasons"), F.sum("last.games").alias("games"), F.max("last.score").alias("best"),
        F.sort_array(F.collect_list(F.struct("season", "last"))).alias("each"))
    points = F.aggregate("each", F.lit(0.0), lambda total, s: total + s["last"]["games"] * s["last"]["score"])
    return listed.withColumn("points", points).select(
        "player", "seasons", "games", "points", F.when(F.col("games") > 0, F.col("points") / F.col("games")).alias("points_per_game"), "best")


def player_careers(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Careers from the stored feed. Malformed lines go to ``folder`` with their number and reason."""
    (lines,) = tables(spark, base_dir, "score_lines")
    records, _ = ingest_score_feed(spark, lines, folder or run_dir(spark, "careers"), games=True)
    return careers(records)
