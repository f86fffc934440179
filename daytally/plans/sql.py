"""SQL fragments shared by the reference queries of the jobs (DuckDB dialect)."""

# Kept transactions: one row per transaction_id (nulls one group), the highest batch_id, then
# the greatest amount (NaN highest, null lowest), then the other columns, surviving; kept when
# amount > 0. transaction_date is the UTC day of timestamp.
KEPT_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_id DESC, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, merchant DESC NULLS LAST, received_at DESC NULLS LAST
  ) AS rn
  FROM txn_raw
),
kept AS (
  SELECT transaction_id, customer_id, amount, "timestamp", merchant, batch_id, received_at,
         CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date
  FROM ranked WHERE rn = 1 AND amount > 0
),
daily AS (
  SELECT customer_id, transaction_date, sum(amount) AS daily_total
  FROM kept GROUP BY customer_id, transaction_date
),
daily_rows AS (
  SELECT * FROM daily
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND isfinite(daily_total)
)
"""


def with_kept(body: str) -> str:
    """Prefix a query, which may start with its own WITH clause, with the shared CTEs."""
    body = body.strip()
    if body[:4].upper() == "WITH":
        return "WITH " + KEPT_CTE.strip() + ",\n" + body[4:].strip()
    return "WITH " + KEPT_CTE.strip() + "\n" + body
