"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.session import checkpoint_root


def _star(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``least``, the smallest of u and its neighbours.

    The minima are stored first, so that the join can split a node with very many links.
    """
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least")).checkpoint()
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links, whose two columns hold long ids.

    ``component`` is the smallest node of the component. Works by alternating two steps that hang
    each node's neighbours onto their smallest member, until the links no longer change; the
    number of rounds grows with the logarithm of the number of nodes. No row is returned for
    nodes without links. An empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct().checkpoint()
        small = _star(large)
        edges = (
            small.select("u", F.col("least").alias("v"))
            .union(small.select(F.col("v").alias("u"), F.col("least").alias("v")))
            .filter("u != v")
            .distinct()
            .checkpoint()
        )
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
