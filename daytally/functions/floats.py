"""Checks of the narrowing from double totals to the 32-bit floats the serving table stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x: Column) -> Column:
    """Round half away from zero to two decimals, starting from the shortest decimal text.

    Going through the shortest text (``cast as string``) and then an exact decimal avoids the
    binary error of rounding the double itself: 0.125 rounds to 0.13. The decimal holds every
    digit of that text, so there is one rounding. Null from 1e18 on, where doubles have no cents.
    """
    return F.round(x.cast("string").try_cast("decimal(38,20)"), 2)


def loses_a_cent(total: Column) -> Column:
    """True where the total and its float narrowing differ once both are rounded to cents."""
    narrowed = total.cast("float")
    return F.coalesce(round_cents(total) != round_cents(narrowed), total != narrowed.cast("double"))
