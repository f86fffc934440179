"""Amount predicates.

Validation keeps exactly ``amount > 0``: null, zero and negatives fail, while NaN and
+Infinity pass because Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_amount(amount: Column) -> Column:
    """True where the amount passes validation; null amounts give false."""
    return F.coalesce(amount > F.lit(0.0), F.lit(False))


def is_finite(x: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def invalid_reason(amount: Column) -> Column:
    """Why an amount fails validation: 'null', 'zero' or 'negative'; null when it passes."""
    return (
        F.when(amount.isNull(), F.lit("null"))
        .when(amount == F.lit(0.0), F.lit("zero"))
        .when(amount < F.lit(0.0), F.lit("negative"))
    )
