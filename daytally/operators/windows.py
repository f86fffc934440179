"""Time-series reports over daily totals, expressed as window functions.

Windows partition by customer over rows that are already aggregated to one per customer and
day, so a window partition holds at most one row per calendar day of that customer, however
many transactions a hot customer has. The per-day ranking keeps only the top k rows of every
day in each input partition before its shuffle (Spark plans a partial WindowGroupLimit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative ``daily_total`` per customer up to and including each day."""
    w = Window.partitionBy("customer_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "customer_id", "transaction_date", "daily_total", F.sum("daily_total").over(w).alias("cumulative_total")
    )


def rolling_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """Spend and active days over the ``days`` calendar days ending on each day."""
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "customer_id",
        "transaction_date",
        F.sum("daily_total").over(w).alias(f"rolling_{days}day_total"),
        F.count(F.lit(1)).over(w).alias(f"active_days_{days}"),
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each daily total against the customer's previous active day."""
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    prev_date = F.lag("transaction_date").over(w)
    prev_total = F.lag("daily_total").over(w)
    return daily.select(
        "customer_id",
        "transaction_date",
        "daily_total",
        prev_date.alias("previous_date"),
        prev_total.alias("previous_total"),
    ).withColumn(
        "change",
        F.when(F.col("previous_date").isNotNull(), F.col("daily_total") - F.col("previous_total")),
    )


def top_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k largest daily totals of each day; ties go to the smaller customer id."""
    w = Window.partitionBy("transaction_date").orderBy(F.col("daily_total").desc(), F.col("customer_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("transaction_date", F.col("rank").cast("int").alias("rank"), "customer_id", "daily_total")
    )
