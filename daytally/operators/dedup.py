"""Keeping one row per key.

The survivor is chosen with one aggregate, ``max(struct(preference..., other columns...))``.
Struct comparison is field by field with nulls lowest and NaN highest, so a preference such
as (batch_id, amount) picks the latest delivery and then the greatest amount, and the other
columns break any remaining tie in a fixed way. Being an aggregate, it is combined partially
before the shuffle: a key held by a third of all rows still sends one row per input partition,
not all of its copies, to the task that owns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one(
    df: DataFrame,
    key: Sequence[str],
    prefer: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one whole row per ``key``; null keys form one group.

    ``prefer`` lists expressions whose greatest value wins, in priority order. The remaining
    columns break ties, so the result is deterministic. Column order is kept.
    """
    key = list(key)
    columns = df.columns
    rest = [c for c in columns if c not in key]
    # A preference given by name is one of the row's own columns, so it is carried only once.
    fields = [F.col(p) if isinstance(p, str) else p.alias(f"__p{i}") for i, p in enumerate(prefer)]
    fields += [F.col(c) for c in rest if c not in [p for p in prefer if isinstance(p, str)]]
    best = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias("__best"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"__best.{c}").alias(c) for c in rest]).select(
        *columns
    )


def latest_copy(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction id: the highest batch_id, then the greatest amount."""
    return keep_one(df, [key], prefer=["batch_id", "amount"])


def first_copy(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction id: the lowest batch_id, then the greatest amount."""
    return keep_one(df, [key], prefer=[-F.col("batch_id"), "amount"])


def latest_event(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction id: the latest timestamp, then the greatest amount."""
    return keep_one(df, [key], prefer=["timestamp", "amount"])
