"""Identifier checks and case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID v4 text: lower-case hex 8-4-4-4-12, version digit 4, variant digit 8, 9, a or b.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
# Canonical customer id: 'C' and one or more ASCII digits.
CUSTOMER_ID_PATTERN = r"^C[0-9]+\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(s: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(s, _UPPER, _LOWER)


def is_canonical_transaction_id(s: Column) -> Column:
    return F.coalesce(s.rlike(UUID_V4_PATTERN), F.lit(False))


def is_canonical_customer_id(s: Column) -> Column:
    return F.coalesce(s.rlike(CUSTOMER_ID_PATTERN), F.lit(False))
