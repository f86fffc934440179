"""How daily totals came about, delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.refresh import total_revisions
from daytally.sources.tables import read_raw


def daily_total_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every change that a delivery of txn_raw made to a daily total, with the total before and after."""
    return total_revisions(read_raw(spark, tables))


# States the totals after every delivery from the whole history, and keeps those whose transactions differ
# from the state before.
DAILY_TOTAL_REVISIONS_SQL = """
WITH deliveries AS (SELECT DISTINCT batch_id AS b FROM txn_raw),
ranked AS (
  SELECT d.b, r.*, row_number() OVER (
    PARTITION BY d.b, r.transaction_id
    ORDER BY r.batch_id DESC, r.amount DESC NULLS LAST, r."timestamp" DESC NULLS LAST, r.customer_id DESC NULLS LAST
  ) AS rn
  FROM deliveries d JOIN txn_raw r ON r.batch_id <= d.b
),
states AS (
  SELECT b, customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date, sum(amount) AS total,
         string_agg(coalesce(transaction_id, '~') || ':' || amount, ',' ORDER BY transaction_id, amount) AS counted
  FROM ranked WHERE rn = 1 AND amount > 0 GROUP BY ALL
),
grid AS (
  SELECT k.customer_id, k.transaction_date, d.b, s.total, s.counted,
         lag(s.counted) OVER w AS counted_before, lag(s.total) OVER w AS total_before
  FROM (SELECT DISTINCT customer_id, transaction_date FROM states) k CROSS JOIN deliveries d
  LEFT JOIN states s ON s.b = d.b AND s.customer_id IS NOT DISTINCT FROM k.customer_id
    AND s.transaction_date IS NOT DISTINCT FROM k.transaction_date
  WINDOW w AS (PARTITION BY k.customer_id, k.transaction_date ORDER BY d.b)
)
SELECT customer_id, transaction_date, b AS batch_id, total_before AS previous_total, total AS new_total
FROM grid WHERE counted IS DISTINCT FROM counted_before
"""
