"""Grouped sums, counts and extremes over kept transactions.

Every aggregate here is algebraic, so Spark computes a partial result per input partition
before shuffling on the grouping key. Reports with a distinct count aggregate twice (first on
the grouping key plus the counted column, then on the grouping key) instead of planning an
Expand over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import is_finite
from daytally.functions.time import day_in_zone, utc_day, utc_hour
from daytally.operators.dedup import latest_copy
from daytally.operators.validate import keep_positive


def with_day(df: DataFrame, ts: str = "timestamp", out: str = "transaction_date", tz: str = "UTC") -> DataFrame:
    """Add the calendar day of ``ts`` in time zone ``tz`` (UTC by default)."""
    return df.withColumn(out, day_in_zone(F.col(ts), tz))


def sum_by(df: DataFrame, keys: Sequence[str], value: str = "amount", out: str = "daily_total") -> DataFrame:
    """Sum ``value`` per group as a double; groups with null keys are kept."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("double")).alias(out))


def kept_transactions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest copy of each transaction id, kept when its amount is positive.

    With ``columns``, only those columns (plus the id, batch_id and amount) are carried
    through the deduplication shuffle and used to break ties; results computed from those
    columns are the same, and the scan reads nothing else.
    """
    if columns is not None:
        wanted = ["transaction_id", "batch_id", "amount"] + [c for c in columns if c not in ("transaction_id", "batch_id", "amount")]
        raw = raw.select(*wanted)
    return keep_positive(latest_copy(raw))


def daily_totals(kept: DataFrame, tz: str = "UTC") -> DataFrame:
    """Sum kept amounts per customer and calendar day into ``daily_total``."""
    return sum_by(with_day(kept.select("customer_id", "timestamp", "amount"), tz=tz), ["customer_id", "transaction_date"])


def transform(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dedup, validate and sum raw rows into daily customer totals."""
    return daily_totals(kept_transactions(raw, ["customer_id", "timestamp"]), tz=tz)


def finite_daily_rows(daily: DataFrame) -> DataFrame:
    """Daily totals with a non-null key and a finite total, the input of time-series reports."""
    return daily.where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & is_finite(F.col("daily_total"))
    )


def customer_day_stats(kept: DataFrame) -> DataFrame:
    """Count, total, smallest, largest and mean kept amount per customer and UTC day."""
    return (
        with_day(kept)
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .withColumn("avg_amount", F.col("total") / F.col("transactions"))
    )


def merchant_daily_totals(kept: DataFrame) -> DataFrame:
    """Count and total per merchant text and UTC day."""
    return (
        with_day(kept)
        .groupBy("merchant", "transaction_date")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total"))
    )


def daily_active_customers(kept: DataFrame) -> DataFrame:
    """Distinct customers, transactions and spend per UTC day."""
    per_customer = (
        with_day(kept)
        .where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    )
    return per_customer.groupBy("transaction_date").agg(
        F.count("customer_id").alias("active_customers"),
        F.sum("n").alias("transactions"),
        F.sum("s").alias("total"),
    )


def hourly_volume(kept: DataFrame) -> DataFrame:
    """Count and spend per UTC hour of day and merchant."""
    return (
        kept.where(F.col("timestamp").isNotNull())
        .withColumn("hour", utc_hour(F.col("timestamp")))
        .groupBy("hour", "merchant")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total"))
    )


def customer_activity_span(kept: DataFrame) -> DataFrame:
    """First and last event time, active days and transaction count per customer."""
    per_day = (
        with_day(kept.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_day.groupBy("customer_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("transaction_date").alias("active_days"),
        F.sum("n").alias("transactions"),
    )


def amount_histogram(kept: DataFrame) -> DataFrame:
    """Count and total per merchant and decimal order of magnitude of the amount."""
    return (
        kept.where(is_finite(F.col("amount")))
        .withColumn("bucket", F.floor(F.log10("amount")).cast("int"))
        .groupBy("merchant", "bucket")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total"))
    )


def customer_merchant_mix(kept: DataFrame) -> DataFrame:
    """Total spend, merchant count and the merchant with the largest share per customer.

    Sums are taken per (customer, merchant) first, so the per-customer step sees one row per
    merchant of the customer however many transactions a hot customer holds.
    """
    per_merchant = (
        kept.where(F.col("customer_id").isNotNull() & is_finite(F.col("amount")))
        .groupBy("customer_id", "merchant")
        .agg(F.sum("amount").alias("s"))
    )
    top = F.min(F.when(F.col("merchant").isNotNull(), F.struct((-F.col("s")).alias("neg"), F.col("merchant"))))
    return (
        per_merchant.groupBy("customer_id")
        .agg(
            F.sum("s").alias("total"),
            F.count("merchant").alias("merchants"),
            top.alias("top"),
        )
        .select(
            "customer_id",
            "total",
            "merchants",
            F.col("top.merchant").alias("top_merchant"),
            (-F.col("top.neg") / F.col("total")).alias("top_share"),
        )
    )


def control_totals(df: DataFrame, value: str = "daily_total") -> DataFrame:
    """Row count and grand total of a table, each value widened to double."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("double")).alias("total"))


def column_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One wide row: ``rows`` and, per column, ``<c>_nulls``, ``<c>_min`` and ``<c>_max``."""
    columns = list(columns or df.columns)
    exprs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        exprs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
        ]
    return df.agg(*exprs)
