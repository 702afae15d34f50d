"""Reports over the raw season-record feed (``score_lines``).

Lines are parsed strictly with the fixed nine-field schema of
``tidemark.sources.score_feed``; malformed lines are quarantined with a reason, never
guessed at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.windows import from_epoch_millis
from tidemark.operators.hop import hop_aggregate
from tidemark.operators.sinks import print_small
from tidemark.plans.common import tables
from tidemark.session import run_dir
from tidemark.sources import score_feed
from tidemark.sources.sample import sample_with_replacement

# DuckDB statement of the strict parse: one CR dropped, nine fields, numeric checks.
_VALID_LINES_CTE = r"""
WITH c AS (SELECT line_id, file_name, emit_ms, line, regexp_replace(line, '\r$', '') AS l FROM score_lines),
f AS (SELECT *, string_split(l, ',') AS f FROM c),
v AS (SELECT *,
        CASE WHEN regexp_full_match(l, '[ \t]*') THEN 'blank'
             WHEN len(f) <> 9 THEN 'field_count'
             WHEN NOT (regexp_full_match(f[4], '-?[0-9]+')
                       AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
                       AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?')
                       AND regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?')
                       AND regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?')
                       AND regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?')) THEN 'bad_number'
        END AS reason FROM f),
valid AS (SELECT line_id, f[1] AS season, f[2] AS player, f[3] AS play_num,
                 TRY_CAST(f[4] AS INTEGER) AS first_court, CAST(f[5] AS DOUBLE) AS play_time,
                 CAST(f[6] AS DOUBLE) AS assists, CAST(f[7] AS DOUBLE) AS steals,
                 CAST(f[8] AS DOUBLE) AS blocks, CAST(f[9] AS DOUBLE) AS scores, emit_ms
          FROM v WHERE reason IS NULL)
"""

SCORE_CSV_INGEST_SQL = _VALID_LINES_CTE + """
SELECT line_id, season, player, play_num, first_court, play_time, assists, steals, blocks, scores,
       emit_ms AS event_ms FROM valid
"""

SCORE_CSV_REJECTS_SQL = _VALID_LINES_CTE + """
SELECT line_id, file_name, line, reason FROM v WHERE reason IS NOT NULL
"""

TOP_SCORERS_SQL = _VALID_LINES_CTE + """
SELECT player, COUNT(*) AS num FROM valid GROUP BY player ORDER BY num DESC, player LIMIT 3
"""

LABELED_PREVIEW_SQL = _VALID_LINES_CTE + """
SELECT 'result' AS label, player, COUNT(*) AS num FROM valid GROUP BY player
ORDER BY num DESC, player LIMIT 3
"""

SCORE_HOP_BATCH_SQL = _VALID_LINES_CTE + """
, w AS (SELECT player, scores, to_timestamp(CAST(emit_ms // 1000 - i AS DOUBLE)) AS hop_start
        FROM valid, range(2) r(i))
SELECT hop_start AS "hopStart", hop_start + INTERVAL 2 SECOND AS "hopEnd", player,
       COUNT(*) AS num, SUM(scores) AS total
FROM w GROUP BY hop_start, player
"""

# The declared result record of the player hopping-window report.
HOP_RESULT_SCHEMA = T.StructType([
    T.StructField("hopStart", T.TimestampType()),
    T.StructField("hopEnd", T.TimestampType()),
    T.StructField("player", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("total", T.DoubleType()),
])


def ingest_score_feed(spark: SparkSession, lines: DataFrame, folder: str, games: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse the feed once and write it as a table with two parts: typed valid records
    and quarantined lines with their reason. Returns (records, quarantine) read back.

    Both outcomes come from a single scan, written partitioned by outcome. With ``games`` a
    line also needs a number of games in its third field.
    """
    line, fields = F.col("line"), F.col("_fields")
    reason = score_feed.reject_reason(line, fields, games)
    valid = reason.isNull()
    names = [n for n, _ in score_feed.RECORD_FIELDS]
    typed = [F.when(valid, c).alias(n)
             for n, c in zip(names, score_feed.typed_fields(line, fields))]
    parsed = score_feed.split_once(lines).select(
        "line_id", "file_name", "line", reason.alias("reason"), *typed,
        F.col("emit_ms").alias("event_ms"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"))
    parsed.write.mode("error").partitionBy("outcome").parquet(folder)
    stored = spark.read.schema(parsed.schema).parquet(folder)
    records = stored.where(F.col("outcome") == "valid").select("line_id", *names, "event_ms")
    quarantine = stored.where(F.col("outcome") == "rejected").select("line_id", "file_name", "line", "reason")
    return records, quarantine


def score_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = tables(spark, base_dir, "score_lines")
    records, _ = ingest_score_feed(spark, lines, run_dir(spark, "score_feed"))
    return records


def score_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line failing strict parsing, stored unchanged, with the first failing check."""
    (lines,) = tables(spark, base_dir, "score_lines")
    return score_feed.rejected_lines(lines)


def season_leaders(spark: SparkSession, path: str) -> DataFrame:
    """Each season's top scorers, with ties, from a folder of raw text files of season records.

    Malformed lines are stored in the quarantine with their file and reason.
    """
    lines = score_feed.read_score_text(spark, path).withColumn("emit_ms", F.lit(None).cast("long"))
    records, _ = ingest_score_feed(spark, lines, f"{run_dir(spark, 'season_files')}/feed")
    best = records.groupBy(F.regexp_replace("season", "^\ufeff", "").alias("season"),
                           F.trim("player").alias("player")).agg(F.max("scores").alias("scores"))
    top = best.groupBy("season").agg(F.max("scores").alias("scores"))
    return best.join(top, ["season", "scores"]).select("season", "player", "scores")


def top_players_sql(spark: SparkSession, records: DataFrame, k: int = 3,
                    view: str | None = None) -> DataFrame:
    """The k players with the most valid records, counted by SQL over a named view.

    Each call names its own view unless one is given, so concurrent calls in one session
    cannot read each other's records.
    """
    view = view or f"season_records_{uuid.uuid4().hex[:12]}"
    records.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT player, COUNT(*) AS num FROM {view}
        GROUP BY player ORDER BY num DESC, player LIMIT {int(k)}""")


def top_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = tables(spark, base_dir, "score_lines")
    return top_players_sql(spark, score_feed.valid_records(lines))


def labeled_preview(spark: SparkSession, base_dir: str, label: str = "result") -> DataFrame:
    """The top three players with a label column; the rows are also printed as
    ``label> player,num``, as a print sink with a label does."""
    (lines,) = tables(spark, base_dir, "score_lines")
    top = top_players_sql(spark, score_feed.valid_records(lines))
    return print_small(top, label).select(F.lit(label).alias("label"), "player", "num")


def player_hops(records: DataFrame) -> DataFrame:
    """Per player, valid lines and summed scores in 2 s windows sliding every second,
    conformed by name to the declared result record."""
    timed = records.withColumn("event_time", from_epoch_millis("event_ms"))
    out = hop_aggregate(timed, "event_time", slide="1 second", size="2 seconds", keys=["player"],
                        aggs={"num": ("rows", None), "total": ("sum", "scores")},
                        start_name="hopStart", end_name="hopEnd")
    return out.to(HOP_RESULT_SCHEMA)


def score_hop_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = tables(spark, base_dir, "score_lines")
    return player_hops(score_feed.valid_records(lines, keep=[F.col("emit_ms").alias("event_ms")]))


def score_replay_sample(spark: SparkSession, base_dir: str, n: int | None = None,
                        seed: int = 7) -> DataFrame:
    """``n`` seeded draws with replacement from the valid records (default: as many draws
    as there are valid lines), numbered 0..n-1, the same for any partitioning."""
    (lines,) = tables(spark, base_dir, "score_lines")
    records = score_feed.valid_records(lines)
    if n is None:
        n = records.count()
    return sample_with_replacement(spark, records, n, seed=seed, order_col="line_id")
