"""Read the Parquet tables of a data folder, as batch tables or as replayed streams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.windows import floor_to, micros


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir``: one Parquet file or a folder of them."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of a table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path on any file system that Spark reads is a file and not a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(place) and system.getFileStatus(place).isFile()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table as a stream, file by file in modification-time order.

    The schema is fixed up front from the table itself, never inferred per batch. A table
    stored as a single file is read from its folder through a file-name filter, because the
    file source only watches folders.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Put a finished folder in its place at once, so that a stream never sees a part of it."""
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(target.getParent())
    if not system.rename(source, target):
        raise RuntimeError(f"could not move {source} to {target}")


def write_by_time(rows: DataFrame, folder: str, time_col: str, piece: str) -> Iterator[int]:
    """Place ``rows`` under ``folder`` piece by piece in time order, yielding each piece's start
    (in microseconds) once it is there.

    Pieces start at multiples of ``piece`` since the epoch and hold at least one row. All are
    written beside ``folder`` in one pass over ``rows``, into as many files as their size needs.
    Pieces that an earlier run placed stay as they are.
    """
    spark, staged = rows.sparkSession, f"{folder}-staged/{uuid.uuid4().hex}"
    start = floor_to(micros(time_col), to_micros(piece)).alias("piece_start")
    (rows.where(F.col(time_col).isNotNull()).select("*", start).hint("rebalance", "piece_start")
     .write.partitionBy("piece_start").parquet(staged))
    for (first,) in sorted(spark.read.schema("piece_start long").parquet(staged).distinct().collect()):
        if not _exists(spark, f"{folder}/{first}"):
            _move(spark, f"{staged}/piece_start={first}", f"{folder}/{first}")
        yield first


def watch_pieces(rows: DataFrame, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the pieces that ``write_by_time`` writes of ``rows`` under ``folder``."""
    spark = rows.sparkSession
    if not _exists(spark, f"{folder}/none/_SUCCESS"):  # so that the folder exists
        rows.limit(0).write.mode("append").parquet(f"{folder}/none")
    reader = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
