"""Next-day spend forecast per customer from the whole history of daily totals.

For each customer a weighted least-squares line is fitted through all calendar days from its first
to its last active day (missing days count as zero) and projected one day ahead, floored at zero.
A day's weight halves every ``half_life`` days, so old days count less but are never cut off. The
sums over all calendar days have closed forms; those over active days are one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _weight_sums(days: Column, w: float) -> tuple[Column, Column, Column]:
    """Sums of w^i, i * w^i and i^2 * w^i over i = 0 .. days - 1."""
    n, last = days.cast("double"), F.pow(F.lit(w), days)
    s0 = (1 - last) / (1 - w)
    s1 = (w * s0 - n * last) / (1 - w)
    s2 = (w * s0 + 2 * w * s1 - n * n * last) / (1 - w)
    return s0, s1, s2


def next_day_forecast(daily: DataFrame, half_life: float = 7.0) -> DataFrame:
    """Forecast of each customer's total for the day after its last active day.

    A customer with a single calendar day of history has no trend: its forecast is that total.
    """
    w = 0.5 ** (1 / half_life)
    last = daily.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_active"), F.min("transaction_date").alias("first_active")
    )
    age = F.datediff("last_active", "transaction_date")
    weighted = F.pow(F.lit(w), age) * F.col("daily_total")
    sums = (
        daily.join(last, "customer_id")
        .groupBy("customer_id", "last_active", "first_active")
        .agg(F.count("*").alias("history_days"), F.sum(weighted).alias("sy"), F.sum(-age * weighted).alias("sxy"))
    )
    days = F.datediff("last_active", "first_active") + 1
    s0, s1, s2 = _weight_sums(days, w)
    mean = F.col("sy") / s0
    # Days are numbered 0, -1, -2, ... back from the last active one.
    slope = F.when(days > 1, (s0 * F.col("sxy") + s1 * F.col("sy")) / (s0 * s2 - s1 * s1)).otherwise(0.0)
    return sums.select(
        "customer_id",
        F.date_add("last_active", 1).alias("forecast_date"),
        F.greatest(mean + slope * (1 + s1 / s0), F.lit(0.0)).alias("forecast_total"),
        slope.alias("trend_per_day"),
        mean.alias("weighted_mean"),
        "history_days",
    )
