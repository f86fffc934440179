"""Checks of the serving table against itself and against totals recomputed from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import aggregates as agg
from daytally.plans.sql import with_kept
from daytally.schemas import DAILY_KEY
from daytally.sources import serving
from daytally.sources.tables import read_raw, read_served


def _recomputed(spark: SparkSession, tables: str) -> DataFrame:
    daily = agg.transform(read_raw(spark, tables))
    return daily.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and grand total of the serving table, each float widened to double."""
    return agg.control_totals(read_served(spark, tables))


CONTROL_TOTALS_SQL = "SELECT count(*) AS rows, sum(CAST(daily_total AS DOUBLE)) AS total FROM served_totals"


def customer_lookup(spark: SparkSession, tables: str, customer_id: str = "C10000") -> DataFrame:
    """One customer's served daily totals in date order (exact match on the id)."""
    return serving.lookup(read_served(spark, tables), customer_id=customer_id)


CUSTOMER_LOOKUP_SQL = """
SELECT customer_id, transaction_date, daily_total FROM served_totals
WHERE customer_id = 'C10000' ORDER BY transaction_date
"""


def preview_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first n served rows in key order."""
    return serving.preview(read_served(spark, tables), n, order_by=DAILY_KEY)


PREVIEW_ROWS_SQL = """
SELECT customer_id, transaction_date, daily_total FROM served_totals
ORDER BY customer_id, transaction_date LIMIT 10
"""


def stale_serving_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Served rows whose key has no valid transaction any more; an upsert never removes them."""
    return read_served(spark, tables).join(_recomputed(spark, tables), on=DAILY_KEY, how="left_anti")


STALE_SERVING_KEYS_SQL = with_kept(
    """
SELECT s.* FROM served_totals s
WHERE NOT EXISTS (
  SELECT 1 FROM daily d WHERE d.customer_id = s.customer_id AND d.transaction_date = s.transaction_date
)
"""
)


def serving_drift_check(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose served total differs from the recomputed total narrowed to a float."""
    served = read_served(spark, tables).withColumnRenamed("daily_total", "served_total")
    recomputed = _recomputed(spark, tables).withColumnRenamed("daily_total", "recomputed_total")
    joined = served.join(recomputed, on=DAILY_KEY, how="inner")
    differs = ~F.col("served_total").eqNullSafe(F.col("recomputed_total").cast("float"))
    return joined.where(differs).select(
        *DAILY_KEY,
        "served_total",
        "recomputed_total",
        (F.col("recomputed_total") - F.col("served_total").cast("double")).alias("difference"),
    )


SERVING_DRIFT_CHECK_SQL = with_kept(
    """
SELECT s.customer_id, s.transaction_date, s.daily_total AS served_total,
       d.daily_total AS recomputed_total,
       d.daily_total - CAST(s.daily_total AS DOUBLE) AS difference
FROM served_totals s JOIN daily d
  ON d.customer_id = s.customer_id AND d.transaction_date = s.transaction_date
WHERE s.daily_total IS DISTINCT FROM CAST(d.daily_total AS FLOAT)
"""
)


def serving_reconciliation_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: served rows and total against rows and total recomputed from transactions."""
    served = read_served(spark, tables).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("served_rows"), F.sum(F.col("daily_total").cast("double")).alias("served_total")
    )
    recomputed = _recomputed(spark, tables).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("recomputed_rows"), F.sum("daily_total").alias("recomputed_total")
    )
    joined = served.join(recomputed, on="transaction_date", how="full")
    return joined.select(
        "transaction_date",
        F.coalesce("served_rows", F.lit(0)).alias("served_rows"),
        "served_total",
        F.coalesce("recomputed_rows", F.lit(0)).alias("recomputed_rows"),
        "recomputed_total",
        (F.col("recomputed_total") - F.col("served_total")).alias("difference"),
    )


SERVING_RECONCILIATION_BY_DAY_SQL = with_kept(
    """
WITH s AS (
  SELECT transaction_date, count(*) AS served_rows, sum(CAST(daily_total AS DOUBLE)) AS served_total
  FROM served_totals GROUP BY 1
),
r AS (
  SELECT transaction_date, count(*) AS recomputed_rows, sum(daily_total) AS recomputed_total
  FROM daily WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.transaction_date, r.transaction_date) AS transaction_date,
       coalesce(served_rows, 0) AS served_rows, served_total,
       coalesce(recomputed_rows, 0) AS recomputed_rows, recomputed_total,
       recomputed_total - served_total AS difference
FROM s FULL JOIN r ON s.transaction_date = r.transaction_date
"""
)
