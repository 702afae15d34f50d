"""Strict reading of the headerless season-record CSV feed.

A line has nine comma-separated fields, ``season,player,playNum,firstCourt,time,
assists,steals,blocks,scores``, with no quoting. One trailing carriage return is
dropped; nothing else is trimmed, so a blank or a byte-order mark stays part of its
field. A line is valid when it splits into exactly nine fields, the fourth is an
optional minus sign and ASCII digits, and the last five are an optional minus sign,
ASCII digits and an optional point with ASCII digits. Everything else is rejected with
the first failing reason: ``blank``, ``field_count`` or ``bad_number``.

The checks are column expressions, so they run vectorised in the JVM, on batch tables
and streams alike, and no schema is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.patterns import whole_match

INTEGER = r"-?[0-9]+"
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"

# The declared record of a valid line, after its line number.
RECORD_FIELDS = [
    ("season", "string"), ("player", "string"), ("play_num", "string"),
    ("first_court", "int"), ("play_time", "double"), ("assists", "double"),
    ("steals", "double"), ("blocks", "double"), ("scores", "double"),
]

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

RECORD_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(n, _TYPES[t]) for n, t in RECORD_FIELDS])


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _fields(line: Column) -> Column:
    return F.split(without_cr(line), ",", -1)


def reject_reason(line: Column, fields: Column | None = None, games: bool = False) -> Column:
    """NULL for a valid line, else 'blank', 'field_count' or 'bad_number'.

    ``fields`` is the split line, for callers that hold it in a column already. With ``games``
    the third field must be a number too, of one to four digits.
    """
    fields = _fields(line) if fields is None else fields
    numbers_ok = whole_match(F.get(fields, 3), INTEGER)
    if games:
        numbers_ok = numbers_ok & whole_match(F.get(fields, 2), "[0-9]{1,4}")
    for i in range(4, 9):
        numbers_ok = numbers_ok & whole_match(F.get(fields, i), DECIMAL)
    return (F.when((F.size(fields) == 1) & whole_match(F.get(fields, 0), r"[ \t]*"), F.lit("blank"))
            .when(F.size(fields) != 9, F.lit("field_count"))
            .when(~numbers_ok, F.lit("bad_number")))


def typed_fields(line: Column, fields: Column | None = None) -> list[Column]:
    """The nine fields of a valid line with their declared types."""
    fields = _fields(line) if fields is None else fields
    out = []
    for i, (name, kind) in enumerate(RECORD_FIELDS):
        item = F.get(fields, i)
        out.append((item if kind == "string" else item.try_cast(kind)).alias(name))
    return out


def split_once(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the fields of each line as the column ``_fields``, which later steps share."""
    return df.withColumn("_fields", _fields(F.col(line_col)))


def with_reason(df: DataFrame, line_col: str = "line") -> DataFrame:
    return df.withColumn("reason", reject_reason(F.col(line_col)))


def valid_records(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed rows of the valid lines: ``line_id``, the nine fields, then ``keep`` columns."""
    line, fields = F.col(line_col), F.col("_fields")
    good = split_once(df, line_col).where(reject_reason(line, fields).isNull())
    return good.select("line_id", *typed_fields(line, fields), *(keep or []))


def rejected_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Every failing line, unchanged, with ``line_id``, ``file_name`` and its reason."""
    flagged = with_reason(df, line_col)
    return flagged.where(F.col("reason").isNotNull()).select("line_id", "file_name", line_col, "reason")


def read_score_text(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files as text, one row per line: ``line_id``, ``file_name`` and ``line``.

    ``line_id`` is unique within one read (not a position in the file), which is all the
    quarantine needs to point at a line.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("file_name"),
                    F.col("value").alias("line")))
