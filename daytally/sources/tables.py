"""Input tables stored as one Parquet file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.schemas import LINES_SCHEMA, RAW_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Typed delivered transactions with their delivery id and arrival time."""
    return read_table(spark, folder, "txn_raw").select(*RAW_COLUMNS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV text, one row per line."""
    return read_table(spark, folder, "txn_lines").select(*LINES_SCHEMA.fieldNames())


def read_served(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table of daily totals as it stands before a load."""
    return read_table(spark, folder, "served_totals").select("customer_id", "transaction_date", "daily_total")
