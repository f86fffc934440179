"""History and time travel over txn_raw stored by day of arrival.

The rows of each UTC day of ``received_at``, in ascending order of day, are one version of a raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.time import utc_day
from daytally.schemas import RAW_SCHEMA
from daytally.sources.tables import read_raw
from daytally.sources.versions import VersionedTable


def write_by_arrival_day(spark: SparkSession, tables: str) -> VersionedTable:
    """Store every day of arrival as a version, all in one write."""
    raw = read_raw(spark, tables).withColumn("day", utc_day(F.col("received_at")))
    days = raw.select("day").distinct()  # few, so they are numbered in one task
    numbered = days.withColumn("version", F.row_number().over(Window.orderBy("day")).cast("long") - 1)
    table = VersionedTable(spark, "arrivals", RAW_SCHEMA)
    # With the few days sent to every task, no day's rows have to meet in one.
    table.add_versions(raw.join(F.broadcast(numbered), "day"))
    return table


def snapshot_history(spark: SparkSession, tables: str) -> DataFrame:
    """The versions of a raw table that got one version for each day of arrival."""
    return write_by_arrival_day(spark, tables).history()


def snapshot_time_travel(spark: SparkSession, tables: str, version: int = 0) -> DataFrame:
    """What an earlier version of that table holds."""
    return write_by_arrival_day(spark, tables).read(version)


SNAPSHOT_TIME_TRAVEL_SQL = """
SELECT * FROM txn_raw
WHERE CAST(timezone('UTC', received_at) AS DATE) =
      (SELECT min(CAST(timezone('UTC', received_at) AS DATE)) FROM txn_raw)
"""
