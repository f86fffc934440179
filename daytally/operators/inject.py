"""Test input made from real rows: injected copies and injected invalid amounts.

The same seed picks the same rows on any partitioning. Distinct rows are put in the order of their MD5 draws (see
``functions.draws``), and of all rows counted in that order, copies included, an even share is chosen. So exactly
floor(n * fraction) rows are chosen, and the copies of a row are only ever counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.draws import draw

#: Draws have 32 bits. Rows are ordered within blocks of draws that share their first 16.
_BLOCK_BITS = 16

#: Copies of a row that one task writes at a time.
COPIES_AT_ONCE = 10_000


def choose_rows(df: DataFrame, fraction: float, seed: int | str, label: str) -> DataFrame:
    """The distinct rows of which some are chosen, with the number of chosen copies in ``_chosen``.

    ``fraction`` lies between 0 and 1. The numbers add up to floor(n * fraction), and none exceeds the number of
    the row's copies.
    """
    columns = df.columns
    scored = df.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_draw", draw(seed, label, *map(F.col, columns)))
    scored = scored.withColumn("_block", F.shiftright("_draw", 32 - _BLOCK_BITS))
    so_far = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most 2 ** 16 rows, which is why one task may add them up and every task may hold them.
    blocks = scored.groupBy("_block").agg(F.sum("_copies").alias("_size"))
    blocks = blocks.select("_block", (F.sum("_size").over(so_far) - F.col("_size")).alias("_before"))
    in_block = Window.partitionBy("_block").orderBy("_draw", *columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_before") + F.sum("_copies").over(in_block)
    placed = scored.join(F.broadcast(blocks), "_block").withColumn("_end", end)
    share = F.lit(float(fraction))
    chosen = F.floor(F.col("_end") * share) - F.floor((F.col("_end") - F.col("_copies")) * share)
    return placed.select(*columns, chosen.alias("_chosen")).filter("_chosen > 0")


def inject_duplicates(df: DataFrame, fraction: float = 0.1, seed: int | str = 0) -> DataFrame:
    """Append one exact copy each of floor(n * fraction) distinct rows chosen by ``seed``."""
    chosen = choose_rows(df, fraction, seed, "duplicate")
    # A row with many chosen copies is dealt to many tasks in parts before it is repeated.
    parts = chosen.withColumn("_start", F.explode(F.sequence(F.lit(0), F.col("_chosen") - 1, F.lit(COPIES_AT_ONCE))))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.least(F.col("_chosen") - F.col("_start"), F.lit(COPIES_AT_ONCE)).cast("int")
    copies = parts.repartition(tasks, "_start", *df.columns).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
    return df.unionByName(copies.select(*df.columns))


def inject_invalid(
    df: DataFrame,
    key: str = "transaction_id",
    column: str = "amount",
    values: Sequence[float] = (0.0, -10.5, -50.0),
    fraction: float = 0.1,
    seed: int | str = 0,
) -> DataFrame:
    """Set ``column`` to one of ``values`` on floor(n * fraction) chosen rows and every copy of their key.

    All rows sharing a chosen row's key get the same value (null keys never match). Other rows
    and columns are unchanged, and the row count stays n.
    """
    chosen = choose_rows(df, fraction, seed, "invalid")
    keys = chosen.where(F.col(key).isNotNull()).select(F.col(key).alias("__key")).distinct()
    pick = F.pmod(draw(seed, "value", F.col("__key")), F.lit(len(values))) + F.lit(1)
    lookup = keys.withColumn(
        "__value", F.element_at(F.array(*[F.lit(float(v)) for v in values]), pick.cast("int"))
    )
    joined = df.join(lookup, df[key] == lookup["__key"], "left")
    return joined.select(
        *[
            F.when(F.col("__key").isNotNull(), F.col("__value").cast(df.schema[column].dataType)).otherwise(F.col(c)).alias(c)
            if c == column
            else F.col(c)
            for c in df.columns
        ]
    )
