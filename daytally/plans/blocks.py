"""The building blocks of the daily totals pipeline, each run on its own over txn_raw.

These let a user check one step at a time: validation, day derivation, deduplication,
narrowing to the serving types, and writing and reading versioned snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import aggregates as agg
from daytally.operators.dedup import latest_copy
from daytally.operators.validate import keep_positive
from daytally.plans.sql import with_kept
from daytally.schemas import RAW_SCHEMA, SERVING_SCHEMA
from daytally.sources import serving
from daytally.sources.tables import read_raw
from daytally.sources.versions import VersionedTable


def positive_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose amount is strictly positive (NaN and +Infinity pass), copies kept."""
    return keep_positive(read_raw(spark, tables))


POSITIVE_AMOUNTS_SQL = "SELECT * FROM txn_raw WHERE amount > 0"


def with_transaction_date(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with the UTC calendar day of their event time added as transaction_date."""
    return agg.with_day(read_raw(spark, tables))


WITH_TRANSACTION_DATE_SQL = 'SELECT *, CAST(timezone(\'UTC\', "timestamp") AS DATE) AS transaction_date FROM txn_raw'


def latest_copies(spark: SparkSession, tables: str) -> DataFrame:
    """One whole row per transaction id: the highest batch_id, then the greatest amount."""
    return latest_copy(read_raw(spark, tables))


LATEST_COPIES_SQL = with_kept(
    """
SELECT transaction_id, customer_id, amount, "timestamp", merchant, batch_id, received_at
FROM ranked WHERE rn = 1
"""
)


def serving_typed_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily totals of txn_raw narrowed to the serving table's types (the total as a float)."""
    return serving.conform(agg.transform(read_raw(spark, tables)), SERVING_SCHEMA)


SERVING_TYPED_TOTALS_SQL = with_kept(
    "SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS daily_total FROM daily"
)


def snapshot_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Write txn_raw as version 0 of a table, overwrite it with the latest copies as version 1,
    and read the table back (the latest version)."""
    raw, table = read_raw(spark, tables), VersionedTable(spark, "snapshot_overwrite", RAW_SCHEMA)
    table.overwrite(raw)
    table.overwrite(latest_copy(raw))
    return table.read()


SNAPSHOT_OVERWRITE_SQL = LATEST_COPIES_SQL


def snapshot_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write txn_raw as a versioned table and read its latest version."""
    table = VersionedTable(spark, "snapshot_scan", RAW_SCHEMA)
    table.overwrite(read_raw(spark, tables))
    return table.read()


SNAPSHOT_SCAN_SQL = "SELECT * FROM txn_raw"
