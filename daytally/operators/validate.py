"""Amount validation and the rows it sets aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import invalid_reason, is_valid_amount


def keep_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows whose amount is strictly positive; NaN and +Infinity pass."""
    return df.where(F.col(column) > F.lit(0.0))


def quarantine_invalid(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows whose amount fails validation, with ``reason`` 'null', 'zero' or 'negative'."""
    return df.where(~is_valid_amount(F.col(column))).withColumn("reason", invalid_reason(F.col(column)))
