"""Reports over kept transactions and their daily totals.

"Kept transactions" are the rows the daily totals are made of: the latest delivered copy of
each transaction id (highest batch_id, then greatest amount) whose amount is positive.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import is_finite
from daytally.functions.draws import TWO_POW_32, md5_prefix32
from daytally.functions.floats import loses_a_cent
from daytally.functions.ids import ascii_lower
from daytally.operators import aggregates as agg
from daytally.operators import windows
from daytally.operators.dedup import first_copy, latest_copy
from daytally.operators.validate import keep_positive
from daytally.plans.sql import with_kept
from daytally.sources.tables import read_raw


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return agg.kept_transactions(read_raw(spark, tables))


def _daily_rows(spark: SparkSession, tables: str) -> DataFrame:
    return agg.finite_daily_rows(agg.transform(read_raw(spark, tables)))


def daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily customer totals of txn_raw: dedup, keep positive amounts, sum per customer and UTC day."""
    return agg.transform(read_raw(spark, tables))


DAILY_TOTALS_SQL = with_kept("SELECT customer_id, transaction_date, daily_total FROM daily")


def customer_day_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count, total, min, max and mean kept amount per customer and UTC day."""
    return agg.customer_day_stats(_kept(spark, tables))


CUSTOMER_DAY_STATS_SQL = with_kept(
    """
SELECT customer_id, transaction_date, count(*) AS transactions, sum(amount) AS total,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) / count(*) AS avg_amount
FROM kept GROUP BY customer_id, transaction_date
"""
)


def merchant_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Kept transactions and spend per merchant text and UTC day."""
    return agg.merchant_daily_totals(_kept(spark, tables))


MERCHANT_DAILY_TOTALS_SQL = with_kept(
    """
SELECT merchant, transaction_date, count(*) AS transactions, sum(amount) AS total
FROM kept GROUP BY merchant, transaction_date
"""
)


def customer_merchant_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: total spend, number of merchants, and the merchant with the largest share."""
    return agg.customer_merchant_mix(_kept(spark, tables))


CUSTOMER_MERCHANT_MIX_SQL = with_kept(
    """
WITH base AS (
  SELECT customer_id, merchant, sum(amount) AS s FROM kept
  WHERE customer_id IS NOT NULL AND isfinite(amount) GROUP BY customer_id, merchant
),
ranked_m AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY s DESC, merchant ASC) AS r
  FROM base WHERE merchant IS NOT NULL
)
SELECT b.customer_id, sum(b.s) AS total, count(b.merchant) AS merchants,
       any_value(t.merchant) AS top_merchant, any_value(t.s) / sum(b.s) AS top_share
FROM base b LEFT JOIN (SELECT * FROM ranked_m WHERE r = 1) t ON b.customer_id = t.customer_id
GROUP BY b.customer_id
"""
)


def top_customers_per_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k customers with the largest daily totals on each day, ranked 1..k."""
    return windows.top_per_day(_daily_rows(spark, tables), k)


TOP_CUSTOMERS_PER_DAY_SQL = with_kept(
    """
SELECT transaction_date, CAST(rank AS INTEGER) AS rank, customer_id, daily_total FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_date ORDER BY daily_total DESC, customer_id ASC) AS rank
  FROM daily_rows
) WHERE rank <= 10
"""
)


def customer_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's cumulative spend up to and including each active day."""
    return windows.running_totals(_daily_rows(spark, tables))


CUSTOMER_RUNNING_TOTALS_SQL = with_kept(
    """
SELECT customer_id, transaction_date, daily_total,
       sum(daily_total) OVER (PARTITION BY customer_id ORDER BY transaction_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_total
FROM daily_rows
"""
)


def customer_rolling_7day(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's spend over the seven calendar days ending on each active day."""
    return windows.rolling_days(_daily_rows(spark, tables), 7)


CUSTOMER_ROLLING_7DAY_SQL = with_kept(
    """
SELECT a.customer_id, a.transaction_date, sum(b.daily_total) AS rolling_7day_total,
       count(*) AS active_days_7
FROM daily_rows a JOIN daily_rows b
  ON a.customer_id = b.customer_id
 AND b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
GROUP BY a.customer_id, a.transaction_date
"""
)


def day_over_day_change(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's daily total against its previous active day."""
    return windows.day_over_day(_daily_rows(spark, tables))


DAY_OVER_DAY_CHANGE_SQL = with_kept(
    """
SELECT customer_id, transaction_date, daily_total, previous_date, previous_total,
       CASE WHEN previous_date IS NOT NULL THEN daily_total - previous_total END AS change
FROM (
  SELECT *, lag(transaction_date) OVER w AS previous_date, lag(daily_total) OVER w AS previous_total
  FROM daily_rows WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date)
)
"""
)


def daily_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active customers, kept transactions and spend per UTC day."""
    return agg.daily_active_customers(_kept(spark, tables))


DAILY_ACTIVE_CUSTOMERS_SQL = with_kept(
    """
SELECT transaction_date, count(DISTINCT customer_id) AS active_customers,
       count(*) AS transactions, sum(amount) AS total
FROM kept WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""
)


def hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Kept transactions and spend per UTC hour of day and merchant."""
    return agg.hourly_volume(_kept(spark, tables))


HOURLY_VOLUME_SQL = with_kept(
    """
SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, merchant,
       count(*) AS transactions, sum(amount) AS total
FROM kept WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""
)


def customer_activity_span(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's first and last transaction time, active days and transaction count."""
    return agg.customer_activity_span(_kept(spark, tables))


CUSTOMER_ACTIVITY_SPAN_SQL = with_kept(
    """
SELECT customer_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT transaction_date) AS active_days, count(*) AS transactions
FROM kept WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)


def amount_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Kept amounts per merchant in decimal order-of-magnitude buckets."""
    return agg.amount_histogram(_kept(spark, tables))


AMOUNT_HISTOGRAM_SQL = with_kept(
    """
SELECT merchant, CAST(floor(log10(amount)) AS INTEGER) AS bucket, count(*) AS transactions,
       sum(amount) AS total
FROM kept WHERE isfinite(amount) GROUP BY 1, 2
"""
)


def audit_sample(spark: SparkSession, tables: str, rate: float = 0.01) -> DataFrame:
    """A repeatable sample of kept transactions chosen by the MD5 of the transaction id.

    Every copy of an id has the same draw, so the sample is taken before deduplication and
    only the sampled fraction of rows is shuffled.
    """
    raw = read_raw(spark, tables)
    threshold = math.ceil(rate * TWO_POW_32)
    sampled = raw.where(F.col("transaction_id").isNotNull() & (md5_prefix32(F.col("transaction_id")) < F.lit(threshold)))
    return keep_positive(latest_copy(sampled))


AUDIT_SAMPLE_SQL = with_kept(
    """
SELECT transaction_id, customer_id, amount, "timestamp", merchant, batch_id, received_at
FROM kept
WHERE transaction_id IS NOT NULL
  AND CAST(('0x' || substr(md5(transaction_id), 1, 8)) AS UBIGINT) < CAST(0.01 * 4294967296 AS UBIGINT)
"""
)


def hot_customer_detection(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all raw rows, repeats counted.

    The total row count is one scalar from the Parquet footers; the per-customer counts are
    combined per partition before the shuffle, so a hot customer costs one row per partition.
    """
    raw = read_raw(spark, tables)
    total = raw.count()
    counts = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "customer_id", "rows", (F.col("rows") / F.lit(float(max(total, 1)))).alias("share")
    )


HOT_CUSTOMER_DETECTION_SQL = """
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM txn_raw) AS share
FROM txn_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM txn_raw)
"""


def local_day_totals(spark: SparkSession, tables: str, zone: str = "Asia/Kolkata") -> DataFrame:
    """Daily customer totals with the day taken in time zone ``zone``."""
    return agg.transform(read_raw(spark, tables), tz=zone)


LOCAL_DAY_TOTALS_SQL = with_kept(
    """
SELECT customer_id, CAST(timezone('Asia/Kolkata', "timestamp") AS DATE) AS transaction_date,
       sum(amount) AS daily_total
FROM kept GROUP BY 1, 2
"""
)


def _totals_with_exact_sum(kept: DataFrame, out: str) -> DataFrame:
    """Daily totals plus an exact decimal sum, so equal sets of amounts compare equal.

    A double sum depends on the order of its terms, which differs between two aggregations;
    the decimal sum of the same amounts does not. Totals that are not finite, or too large for a
    decimal, compare as doubles.
    """
    day = agg.with_day(kept.select("customer_id", "timestamp", "amount"))
    exact = F.when(is_finite(F.col("amount")), F.col("amount").try_cast("decimal(38,18)"))
    too_large = F.count_if(is_finite(F.col("amount")) & exact.isNull())
    return day.groupBy("customer_id", "transaction_date").agg(
        F.sum("amount").alias(out),
        F.when(too_large == 0, F.try_sum(exact)).alias(f"{out}_exact"),
    )


def _same_total(a: str, b: str) -> F.Column:
    finite = is_finite(F.col(a)) & is_finite(F.col(b))
    exact = F.when(finite, F.col(f"{a}_exact") == F.col(f"{b}_exact"))
    return F.coalesce(exact, F.col(a).eqNullSafe(F.col(b)))


def first_arrival_totals(raw: DataFrame) -> DataFrame:
    """Daily totals when the first delivered copy of each transaction wins."""
    return agg.daily_totals(keep_positive(first_copy(raw)))


def correction_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose total differs between latest-copy-wins and first-copy-wins deduplication.

    Totals are compared as exact sums of their amounts; a key present on one side only
    always differs.
    """
    raw = read_raw(spark, tables)
    latest = _totals_with_exact_sum(agg.kept_transactions(raw), "latest_total")
    first = _totals_with_exact_sum(keep_positive(first_copy(raw)), "first_total")
    cond = latest["customer_id"].eqNullSafe(first["customer_id"]) & latest["transaction_date"].eqNullSafe(
        first["transaction_date"]
    )
    joined = latest.alias("l").join(first.alias("f"), cond, "full")
    both = F.col("l.transaction_date").isNotNull() | F.col("l.customer_id").isNotNull() | F.col("l.latest_total").isNotNull()
    other = F.col("f.transaction_date").isNotNull() | F.col("f.customer_id").isNotNull() | F.col("f.first_total").isNotNull()
    same = both & other & F.coalesce(_same_total("latest_total", "first_total"), F.lit(False))
    return joined.where(~same).select(
        F.coalesce(F.col("l.customer_id"), F.col("f.customer_id")).alias("customer_id"),
        F.coalesce(F.col("l.transaction_date"), F.col("f.transaction_date")).alias("transaction_date"),
        F.col("l.latest_total").alias("latest_total"),
        F.col("f.first_total").alias("first_total"),
    )


CORRECTION_IMPACT_SQL = with_kept(
    """
WITH first_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_id ASC, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, merchant DESC NULLS LAST, received_at DESC NULLS LAST
  ) AS rn FROM txn_raw
),
exact_latest AS (
  SELECT customer_id, transaction_date, sum(amount) AS latest_total,
         sum(CASE WHEN isfinite(amount) THEN CAST(amount AS DECIMAL(38, 18)) END) AS le
  FROM kept GROUP BY 1, 2
),
exact_first AS (
  SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date,
         sum(amount) AS first_total,
         sum(CASE WHEN isfinite(amount) THEN CAST(amount AS DECIMAL(38, 18)) END) AS fe
  FROM first_ranked WHERE rn = 1 AND amount > 0 GROUP BY 1, 2
)
SELECT coalesce(l.customer_id, f.customer_id) AS customer_id,
       coalesce(l.transaction_date, f.transaction_date) AS transaction_date,
       l.latest_total, f.first_total
FROM exact_latest l FULL JOIN exact_first f
  ON l.customer_id IS NOT DISTINCT FROM f.customer_id
 AND l.transaction_date IS NOT DISTINCT FROM f.transaction_date
WHERE l.latest_total IS NULL OR f.first_total IS NULL
   OR CASE WHEN isfinite(l.latest_total) AND isfinite(f.first_total) THEN l.le <> f.fe
           ELSE l.latest_total IS DISTINCT FROM f.first_total END
"""
)


def most_copied_id(raw: DataFrame) -> DataFrame:
    """The case-folded transaction id with the most delivered rows, smallest on ties (one row)."""
    return (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy(ascii_lower(F.col("transaction_id")).alias("folded"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("folded").asc())
        .limit(1)
    )


def trace(raw: DataFrame, transaction_id: str) -> DataFrame:
    """Every delivered copy of one transaction (ASCII case ignored), numbered in delivery order."""
    folded = ascii_lower(F.col("transaction_id"))
    hits = raw.where(folded == ascii_lower(F.lit(transaction_id)))
    w = Window.partitionBy(folded).orderBy(F.col("batch_id").asc(), F.col("amount").asc_nulls_first())
    return hits.withColumn("copy_no", F.row_number().over(w).cast("int"))


def transaction_trace(spark: SparkSession, tables: str, transaction_id: str | None = None) -> DataFrame:
    """All copies of one transaction in delivery order; by default the most-copied id."""
    raw = read_raw(spark, tables)
    if transaction_id is None:
        top = most_copied_id(raw).first()
        if top is None:
            return trace(raw, "").limit(0)
        transaction_id = top["folded"]
    return trace(raw, transaction_id)


TRANSACTION_TRACE_SQL = """
WITH target AS (
  SELECT lower(transaction_id) AS folded, count(*) AS n FROM txn_raw
  WHERE transaction_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, folded ASC LIMIT 1
)
SELECT transaction_id, customer_id, amount, "timestamp", merchant, batch_id, received_at,
       CAST(row_number() OVER (ORDER BY batch_id ASC, amount ASC NULLS FIRST) AS INTEGER) AS copy_no
FROM txn_raw WHERE lower(transaction_id) = (SELECT folded FROM target)
"""


def float_narrowing_check(spark: SparkSession, tables: str) -> DataFrame:
    """Daily totals that lose a cent when narrowed to a 32-bit float."""
    daily = agg.transform(read_raw(spark, tables)).where(is_finite(F.col("daily_total")))
    return daily.where(loses_a_cent(F.col("daily_total"))).select(
        "customer_id", "transaction_date", "daily_total", F.col("daily_total").cast("float").alias("served_value")
    )


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each first-purchase day buy again on each later day.

    Every day with a daily total counts as active, whatever the total.
    """
    active = agg.transform(read_raw(spark, tables)).dropna(subset=["customer_id", "transaction_date"])
    first = F.min("transaction_date").over(Window.partitionBy("customer_id"))
    counts = (
        active.select("transaction_date", first.alias("cohort_date"))
        .groupBy("cohort_date", F.datediff("transaction_date", "cohort_date").alias("days_after"))
        .agg(F.count("*").alias("active_customers"))
    )
    # All customers of a cohort are active on its first day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


COHORT_RETENTION_SQL = with_kept(
    """
WITH active AS (
  SELECT customer_id, transaction_date, min(transaction_date) OVER (PARTITION BY customer_id) AS cohort_date
  FROM daily WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
sizes AS (SELECT cohort_date, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY 1)
SELECT cohort_date, CAST(transaction_date - cohort_date AS INTEGER) AS days_after, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_date) GROUP BY cohort_date, transaction_date, cohort_size
"""
)
