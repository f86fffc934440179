"""Merkle manifest of a dataset: one root digest that vouches for every row, and a proof for each row.

Each row is a leaf. The leaves of a group, in order, form a binary hash tree; the groups' roots form
another tree, whose root is that of the dataset. Trees are evaluated by time-forward processing: every
node has a label, digests wait for their parents in a priority queue ordered by label, and nodes are
visited in that order, so a node finds the digests of its children at the head of the queue. A second
sweep in reverse order hands each node the part of the proof that lies above it.

What a queue holds in one task is bounded: a sweep covers a block of neighbouring leaves, and messages that
leave the block are stored, in label order, for the sweep over the blocks above it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.session import new_workspace

#: A block is the part of a tree over 2^10 neighbouring nodes.
BLOCK_LEVELS = 10


def digest(*parts: str) -> str:
    """Lowercase hexadecimal SHA-256 of the parts one after another."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value in decimal or as text after its length in bytes; '-' for null."""
    texts = [value.cast("string") for value in values]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told).cast("binary"), 256)


class Step(NamedTuple):
    """One level of a proof: the digests of the node's siblings to its left and right ('' if none)."""

    left: str
    right: str


def sweep_up(leaves: Sequence[str], levels: int) -> dict[tuple[int, int], str]:
    """Digest of each node (level, place) of the tree over ``leaves``, up to ``levels`` above them."""
    found: dict[tuple[int, int], str] = {}
    queue = [((0, at), at, leaf) for at, leaf in enumerate(leaves)]
    while queue:
        node, _, first = heapq.heappop(queue)
        children = [first]
        while queue and queue[0][0] == node:
            children.append(heapq.heappop(queue)[2])
        level, at = node
        found[node] = digest(*children) if level else first
        if level < levels:
            heapq.heappush(queue, ((level + 1, at // 2), at, found[node]))
    return found


def sweep_down(found: dict[tuple[int, int], str], above: tuple[Step, ...]) -> list[tuple[Step, ...]]:
    """Proof of each leaf, from its own level upwards; ``above`` is that of the tree's top node."""
    top = max(found)
    queue = [((-top[0], -top[1]), above)]
    proofs: list[tuple[Step, ...]] = []
    while queue:
        (level, at), proof = heapq.heappop(queue)
        level, at = -level, -at
        if level == 0:
            proofs.append(proof)
            continue
        left, right = (level - 1, 2 * at), (level - 1, 2 * at + 1)
        heapq.heappush(queue, ((-left[0], -left[1]), (Step("", found.get(right, "")), *proof)))
        if right in found:
            heapq.heappush(queue, ((-right[0], -right[1]), (Step(found[left], ""), *proof)))
    return proofs[::-1]


def fold(leaf: str, proof: Sequence[Step]) -> str:
    """The root that follows from a leaf and its proof."""
    for left, right in proof:
        leaf = digest(left, leaf, right)
    return leaf


def _written(proof: Sequence[Step]) -> str:
    return " ".join(f"{left},{right}" for left, right in proof)


def _read(proof: str) -> tuple[Step, ...]:
    return tuple(Step(*step.split(",")) for step in proof.split(" ")) if proof else ()


def _levels(nodes: int, most: int) -> int:
    """Levels that a block's sweep climbs in a tree with this many nodes beside each other."""
    return min((nodes - 1).bit_length(), most)


def number_in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` by the columns ``order``, and the tree's ``nodes``.

    Rows are dealt by ranges of their order, and only the numbers of rows in each range are compared.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt.withColumn("serial", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = rows.sparkSession.read.parquet(f"{folder}/ordered").withColumn("range", F.shiftright("serial", 33))
    sizes = ordered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("serial").alias("first"))
    so_far, whole = Window.partitionBy("tree").orderBy("range"), Window.partitionBy("tree")
    before = (F.sum("n").over(so_far) - F.col("n") - F.col("first")).alias("before")
    starts = sizes.select("tree", "range", before, F.sum("n").over(whole).alias("nodes"))
    numbered = ordered.join(starts, ["tree", "range"]).withColumn("at", F.col("serial") + F.col("before"))
    return numbered.drop("range", "serial", "before")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes of a layer by blocks of neighbours, in order."""
    block = F.shiftright("at", levels).alias("block")
    others = [c for c in nodes.columns if c not in ("tree", "nodes", "at")]
    gathered = F.sort_array(F.collect_list(F.struct("at", *others))).alias("members")
    return nodes.groupBy("tree", "nodes", block).agg(gathered)


def grow(nodes: DataFrame, levels: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Sweep up all trees of ``nodes`` (tree, nodes, at, digest); returns the stored layers of blocks and the roots.

    Each layer has one node for a block of the layer below, which is ``levels`` high, until every tree has one node.
    """

    def top(members: pd.Series, nodes: pd.Series) -> pd.Series:
        swept = [sweep_up(list(leaves), _levels(int(n), levels)) for leaves, n in zip(members, nodes)]
        return pd.Series([found[max(found)] for found in swept], dtype="str")

    spark, layers = nodes.sparkSession, []
    while not layers or nodes.filter("nodes > 1").limit(1).count():
        _blocks(nodes, levels).write.parquet(f"{folder}/layer-{len(layers)}")
        layers.append(spark.read.parquet(f"{folder}/layer-{len(layers)}"))
        root = F.pandas_udf(top, "string")("members.digest", "nodes")
        above = F.shiftright(F.col("nodes") + (1 << levels) - 1, levels)
        layers[-1].select("tree", above.alias("nodes"), F.col("block").alias("at"), root.alias("digest")).write.parquet(
            f"{folder}/tops-{len(layers)}"
        )
        nodes = spark.read.parquet(f"{folder}/tops-{len(layers)}")
    return layers, nodes.select("tree", "digest")


def _proofs(block: dict, levels: int) -> list[tuple[Step, ...]]:
    leaves = [member["digest"] for member in block["members"]]
    return sweep_down(sweep_up(leaves, _levels(block["nodes"], levels)), _read(block["above"]))


def descend(layer: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Hand the proofs of the blocks' tops (tree, at, proof, subroot) down to the members of the blocks."""

    def hand_down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                proofs = _proofs(block, levels)
                places = [member["at"] for member in block["members"]]
                written = [_written(proof) for proof in proofs]
                yield pd.DataFrame({"tree": block["tree"], "at": places, "proof": written, "subroot": block["subroot"]})

    return _under(layer, above).mapInPandas(hand_down, "tree string, at long, proof string, subroot string")


def _under(layer: DataFrame, above: DataFrame) -> DataFrame:
    return layer.join(above.withColumnsRenamed({"at": "block", "proof": "above"}), ["tree", "block"])


def build_manifest(
    rows: DataFrame, key: str, group: str, stored: Column, received: Column, levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Manifest of ``rows`` with the proof of every row, and a check of the rows as received.

    The trees' leaves are the digests ``stored`` in ascending order of the integer column ``key`` (null first)
    within each value of ``group``. The groups' roots follow in the order of the group's text by bytes, null
    first. ``received`` is the digest of the row as it is now. Returns per row: the key, leaf, subroot (of its
    group), root, proof_sha256 (digest of the siblings from the leaf up to the root, each level from left to
    right), folded_root (what ``received`` and the proof lead to) and verified (whether that is the root).
    Repeated rows are leaves of their own. No rows give no result. ``levels`` is the height of a block.
    """
    spark = rows.sparkSession
    folder = new_workspace(spark, "manifest")
    # A null group becomes the empty text, which comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows.select(
        F.col(key).cast("long").alias("key"), tree.alias("tree"), stored.alias("digest"), received.alias("received")
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/leaves")
    leaves = number_in_order(spark.read.parquet(f"{folder}/leaves"), ["key", "digest", "row"], folder)
    layers, subroots = grow(leaves.drop("row"), levels, f"{folder}/groups")

    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    numbered = number_in_order(tops, ["group"], f"{folder}/tops")
    top_layers, root = grow(numbered, levels, f"{folder}/root")
    first, none = F.lit(0).cast("long").alias("at"), F.lit("")
    proofs = root.select("tree", first, none.alias("proof"), none.alias("subroot"))
    for layer in reversed(top_layers):
        proofs = descend(layer, proofs, levels)
    proofs = numbered.join(proofs.drop("subroot"), ["tree", "at"]).select(
        F.col("group").alias("tree"), first, "proof", F.col("digest").alias("subroot")
    )
    for layer in reversed(layers[1:]):
        proofs = descend(layer, proofs, levels)

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                out = [
                    (m["key"], m["digest"], block["subroot"], digest(*(d for step in proof for d in step)), fold(m["received"], proof))
                    for m, proof in zip(block["members"], _proofs(block, levels))
                ]
                frame = pd.DataFrame(out, columns=["key", "leaf", "subroot", "proof_sha256", "folded_root"])
                yield frame.astype({"key": "Int64"})

    schema = "key long, leaf string, subroot string, proof_sha256 string, folded_root string"
    found = root.first()
    whole = F.lit(found["digest"] if found else None).cast("string")
    return _under(layers[0], proofs).mapInPandas(prove, schema).select(
        F.col("key").alias(key), "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == whole).alias("verified"),
    )
