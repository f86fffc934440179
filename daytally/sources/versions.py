"""Tables that keep earlier versions, as plain Parquet partitioned by a ``version`` column.

A version is the rows that carry its number. Spark moves the files of a write into place only when all are
written, so a failed write adds no version. The history of a table is a ``groupBy`` over its files, and reading an
earlier version is a filter that leaves all other partitions unread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.session import new_workspace
from daytally.sources import fs


class VersionedTable:
    """A table that this run keeps in a folder of its own."""

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType):
        self.spark, self.name, self.columns = spark, name, schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
        self.folder = new_workspace(spark, name)

    def rows(self) -> DataFrame:
        """Rows of all versions, with their ``version``."""
        if not fs.exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def add_versions(self, rows: DataFrame) -> None:
        """Write rows that carry a ``version``; several versions can come in one write."""
        rows.select(*self.schema.fieldNames()).write.mode("append").partitionBy("version").parquet(self.folder)

    def overwrite(self, rows: DataFrame) -> int:
        """Write rows as the next version; there must be some."""
        last = self.last_version()
        number = 0 if last is None else last + 1
        self.add_versions(rows.withColumn("version", F.lit(number).cast("long")))
        return number

    def last_version(self) -> int | None:
        names = fs.list_names(self.spark, self.folder)
        return max((int(name.split("=")[1]) for name in names if name.startswith("version=")), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, the latest by default."""
        wanted = self.last_version() if version is None else version
        return self.rows().filter(F.col("version") == F.lit(wanted)).select(*self.columns)

    def history(self) -> DataFrame:
        """One row per version: when it was complete, what was done, and its rows, files and bytes."""
        files = self.rows().groupBy("version", "_metadata.file_path").agg(
            F.count("*").alias("rows"),
            F.first("_metadata.file_size").alias("bytes"),
            F.first("_metadata.file_modification_time").alias("written_at"),
        )
        versions = files.groupBy("version").agg(
            F.max("written_at").alias("written_at"),
            F.sum("rows").alias("num_output_rows"),
            F.count("*").alias("num_files"),
            F.sum("bytes").alias("num_output_bytes"),
        )
        earlier = Window.orderBy("version")  # one row per version
        return versions.select(
            "version",
            F.max("written_at").over(earlier).alias("committed_at"),
            F.lit("WRITE").alias("operation"),
            F.lit("Overwrite").alias("mode"),
            F.lag("version").over(earlier).alias("read_version"),
            "num_output_rows",
            "num_files",
            "num_output_bytes",
        )

    def version_at(self, time: Column) -> int | None:
        """The latest version that was complete at a time."""
        return self.history().filter(F.col("committed_at") <= time).agg(F.max("version")).first()[0]

    def erase(self, unwanted: Column) -> dict[int, tuple[int, int]]:
        """Delete rows from all versions; returns for each version its rows before and the rows deleted.

        The other rows are written anew before the old files, which this run has made, are removed.
        """
        counts = self.rows().groupBy("version").agg(F.count("*"), F.count_if(unwanted)).collect()
        if any(erased for _, _, erased in counts):
            folder, old = f"{self.folder}-{uuid.uuid4().hex}", self.folder
            self.rows().filter(~unwanted).write.partitionBy("version").parquet(folder)
            self.folder = folder
            fs.remove_own(self.spark, old)
        return {version: (before, erased) for version, before, erased in counts}
