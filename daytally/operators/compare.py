"""Comparing two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_keyed(before: DataFrame, after: DataFrame, key: Sequence[str], value: str = "daily_total") -> DataFrame:
    """Label each key 'inserted', 'updated', 'unchanged' or 'removed' between two states.

    Values compare with null equal to null and NaN equal to NaN. Returns the key, ``status``,
    ``before_<value>`` and ``after_<value>`` (here ``before_total`` and ``after_total`` when the
    value column is ``daily_total``).
    """
    key = list(key)
    suffix = "total" if value == "daily_total" else value
    b = before.select(*key, F.col(value).alias(f"before_{suffix}"), F.lit(True).alias("__b"))
    a = after.select(*key, F.col(value).alias(f"after_{suffix}"), F.lit(True).alias("__a"))
    joined = b.join(a, on=key, how="full")
    status = (
        F.when(F.col("__b").isNull(), F.lit("inserted"))
        .when(F.col("__a").isNull(), F.lit("removed"))
        .when(F.col(f"before_{suffix}").eqNullSafe(F.col(f"after_{suffix}")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(*key, status.alias("status"), f"before_{suffix}", f"after_{suffix}")
