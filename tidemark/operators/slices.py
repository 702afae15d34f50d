"""Tables cut into slices, such as days, of which later writes replace some.

A write puts its rows into a folder of its own and then enters its slices in an index. Readers
take each slice from its newest entry. Nothing is deleted or overwritten, so an unfinished write
stays unseen, readers are never disturbed, and a write repeated under the same version changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SlicedTable:
    """A table in ``folder`` with the given ``columns`` (as in CREATE TABLE), cut by the column
    ``by``, a date unless ``kind`` names another type."""

    def __init__(self, spark: SparkSession, folder: str, columns: str, by: str, kind: str = "date"):
        self.spark, self.folder, self.by = spark, folder, by
        self.schema, self.entries = f"{columns}, {by} {kind}", f"version long, write string, {by} {kind}"
        # An empty part, so that the index can be read before the first write.
        self._enter(spark.createDataFrame([], self.entries))

    def _enter(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(f"{self.folder}/index")

    def _index(self) -> DataFrame:
        return self.spark.read.schema(self.entries).parquet(f"{self.folder}/index")

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Replace the slices that occur in ``rows``; returns the rows as written."""
        name = uuid.uuid4().hex
        place = f"{self.folder}/rows/write={name}"
        rows.write.partitionBy(self.by).parquet(place)
        written = self.spark.read.schema(self.schema).parquet(place)
        days = written.select(self.by).distinct()
        self._enter(days.select(F.lit(version).cast("long").alias("version"), F.lit(name).alias("write"), self.by).coalesce(1))
        return written

    def last_version(self) -> int:
        """The newest version written, or -1."""
        last = self._index().agg(F.max("version")).first()[0]
        return -1 if last is None else last

    def read(self, slices: list | None = None, before: int | None = None, every_version: bool = False) -> DataFrame:
        """The newest version of each slice, or with ``every_version`` all that was ever written.

        ``slices`` and ``before`` (a version) leave out other slices and later versions. Only the
        files of the chosen slices are read; the list of them, one entry a slice and version,
        passes through the driver.
        """
        entries = self._index()
        if slices is not None:
            entries = entries.where(F.col(self.by).isin(slices))
        if before is not None:
            entries = entries.where(F.col("version") < before)
        if not every_version:
            entries = entries.groupBy(self.by).agg(F.max(F.struct("version", "write")).alias("newest")).select(
                F.col("newest.write").alias("write"), self.by)
        names = [r[0] for r in entries.select(self._name()).collect()]
        if not names:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, write string").parquet(f"{self.folder}/rows")
        return rows.where(self._name().isin(names)).drop("write")

    def _name(self) -> Column:
        """Write and slice as one value, which Spark can test on folder names alone."""
        return F.concat_ws("/", "write", F.col(self.by).cast("string"))
