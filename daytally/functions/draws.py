"""Repeatable pseudo-random draws from MD5 digests.

A draw depends only on the seed, a label and the row's own values, never on partitioning or
on other rows, so the same seed always picks the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def md5_prefix32(text: Column) -> Column:
    """The first 8 hex digits of the MD5 digest of the UTF-8 text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw(seed: int | str, label: str, *parts: Column) -> Column:
    """A 32-bit draw from ``md5(seed ':' label ':' parts...)``; nulls are written as empty."""
    pieces = [F.lit(f"{seed}:{label}")] + [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return md5_prefix32(F.concat_ws(":", *pieces))
