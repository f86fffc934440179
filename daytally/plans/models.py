"""Model-based reports over daily totals, and generated test input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import aggregates as agg
from daytally.operators.forecast import next_day_forecast
from daytally.operators.inject import inject_duplicates, inject_invalid
from daytally.operators.segments import segment_customers
from daytally.session import checkpoint_root
from daytally.sources.tables import read_raw


def customer_spend_segments(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Spending segments of customers from their daily totals (k-means until assignments settle)."""
    checkpoint_root(spark)
    return segment_customers(agg.finite_daily_rows(agg.transform(read_raw(spark, tables))), k=k)


def daily_spend_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's forecast total for the day after its last active day."""
    return next_day_forecast(agg.finite_daily_rows(agg.transform(read_raw(spark, tables))))


def duplicate_injection(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """txn_raw plus one exact copy each of a seeded choice of floor(n * fraction) rows."""
    return inject_duplicates(read_raw(spark, tables), fraction, seed)


def invalid_amount_injection(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """txn_raw with an invalid amount set on a seeded choice of transactions and all their copies."""
    return inject_invalid(read_raw(spark, tables), fraction=fraction, seed=seed)
