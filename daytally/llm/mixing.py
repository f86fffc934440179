"""Mixing of sources to target weights by random replication.

A source whose documents should appear r times on average gets, for each document, a number of
copies drawn from a Poisson distribution with mean r. The draw inverts the distribution at a
uniform number hashed from the document's id, so a rerun gives the same copies and no document
depends on another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.session import checkpoint_root

#: Up to this many numbers (8 MB), the sources' distributions go to every executor; beyond it the
#: documents are shuffled by source, where Spark splits a source with very many documents.
BROADCAST_STEPS = 1_000_000

def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until the rest no longer shows in a double.

    Sums logarithms, so that large means don't underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("upto"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k.cast("double"))
        upto = F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + F.exp(log)))
        return F.struct(log.alias("log"), upto.alias("upto"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["upto"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7) -> DataFrame:
    """Mean number of copies per document of each source, as (source, n_docs, weight, rate).

    ``weights`` gives target shares by source; a source without one gets none. Without
    ``weights``, shares follow the sources' document counts raised to ``temperature``, which lifts
    small sources and damps large ones. The rates keep the total number of documents.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow("n_docs", F.lit(temperature))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(given[F.col("source")] if weights else given.cast("double"), F.lit(0.0))
    weighted = counts.withColumn("weight", weight.cast("double"))
    total = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n_docs").alias("all_docs"))
    rate = F.try_divide(F.col("weight") * F.col("all_docs"), F.col("all_weight") * F.col("n_docs"))
    return weighted.join(F.broadcast(total)).select("source", "n_docs", "weight", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7, seed: int = 0
) -> DataFrame:
    """Replicate documents so that sources reach their target shares, in a global random order.

    Returns the columns of ``docs`` plus ``copy``, counted from 0; a document drawn zero times is
    left out. Null is a source like any other for the default weights. Rows that repeat a doc_id
    are drawn alike; those with a null doc_id are drawn by their content.
    """
    checkpoint_root(docs.sparkSession)
    rates = (
        source_rates(docs, weights, temperature)
        .select(F.col("source").alias("_source"), _poisson_steps(F.col("rate")).alias("_steps"))
        .checkpoint()
    )
    if (rates.agg(F.sum(F.size("_steps"))).first()[0] or 0) <= BROADCAST_STEPS:
        rates = F.broadcast(rates)
    row = F.coalesce("doc_id", F.xxhash64(*docs.columns))
    keyed = docs.withColumn("_row", row).withColumn("_draw", _uniform(F.lit(seed), F.col("_row")))
    copies = F.size(F.filter("_steps", lambda upto: upto <= F.col("_draw")))
    drawn = (
        keyed.join(rates, keyed["source"].eqNullSafe(rates["_source"]))
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_row", "copy"))
    )
    return drawn.repartition("_order").sortWithinPartitions("_order").select(*docs.columns, "copy")
