"""Erasing customers from everything that is stored about them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.ids import ascii_lower
from daytally.operators.aggregates import transform
from daytally.plans.sql import with_kept
from daytally.schemas import DAILY_SCHEMA, RAW_SCHEMA, SERVING_SCHEMA
from daytally.sources.tables import read_raw, read_served
from daytally.sources.versions import VersionedTable

REPORT = "table_name string, rows_before long, rows_erased long, rows_left long"


def belongs_to(customers: Sequence[str]) -> Column:
    """Whether a row's customer is one of the given ones, whatever the case and the spaces around the id."""
    same = lambda text: ascii_lower(F.trim(text))
    wanted = F.array(*[same(F.lit(customer)) for customer in customers]).cast("array<string>")
    return F.coalesce(F.array_contains(wanted, same(F.col("customer_id"))), F.lit(False))


def erase_customers(spark: SparkSession, stored: dict[str, VersionedTable], customers: Sequence[str]) -> DataFrame:
    """Delete all rows of the customers from all versions of the tables, and report on the latest versions.

    Afterwards no file of the tables holds a row of theirs. Totals of other customers stay as they are.
    """
    rows = []
    for name, table in stored.items():
        counts = table.erase(belongs_to(customers))
        before, erased = counts[max(counts)] if counts else (0, 0)
        rows.append((name, before, erased, before - erased))
    return spark.createDataFrame(rows, REPORT)


def store_tables(spark: SparkSession, tables: str) -> dict[str, VersionedTable]:
    """Store the transactions, their daily totals and the serving table."""
    raw = read_raw(spark, tables)
    contents = {
        "raw": (raw, RAW_SCHEMA),
        "daily_totals": (transform(raw), DAILY_SCHEMA),
        "serving": (read_served(spark, tables), SERVING_SCHEMA),
    }
    stored = {name: VersionedTable(spark, name, schema) for name, (_, schema) in contents.items()}
    for name, (rows, _) in contents.items():
        stored[name].overwrite(rows)
    return stored


def customer_erasure(spark: SparkSession, tables: str, customers: Sequence[str] = ("C10000",)) -> DataFrame:
    """Erase customers from the stored transactions, daily totals and serving table."""
    return erase_customers(spark, store_tables(spark, tables), customers)


CUSTOMER_ERASURE_SQL = with_kept(
    """
WITH stored AS (
  SELECT 'raw' AS table_name, customer_id FROM txn_raw
  UNION ALL SELECT 'daily_totals', customer_id FROM daily
  UNION ALL SELECT 'serving', customer_id FROM served_totals
), marked AS (
  SELECT table_name, coalesce(lower(trim(customer_id, ' ')) = 'c10000', false) AS erased FROM stored
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_left
FROM marked GROUP BY table_name
"""
)
