"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint: the majority vote, bit by bit, over the hashes of its
word shingles. Documents whose fingerprints differ in few bits are linked, and linked documents
form groups.

Close fingerprints are found through an embedding. A fingerprint is cut into 32 segments of two
bits, and each segment is mapped to its number of set bits. The Manhattan distance between two
such vectors never exceeds the number of differing bits, so it serves as a lower bound. With the
vector cut into ``distance + 3`` blocks, two vectors within the distance agree in at least three
blocks; every choice of three blocks is therefore a grid cell, and only fingerprints sharing a
cell are compared, first by Manhattan distance and then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.llm.components import connected_components
from daytally.llm.text import ascii_lower, filled, words

_SEGMENTS = 32
_EVEN_BITS = 0x5555555555555555
#: Fingerprints compared with each other in one task; larger cells are dealt out as pairs of blocks.
_BLOCK = 2048


@F.pandas_udf(T.LongType())
def _majority(hashes: pd.Series) -> pd.Series:
    """Fingerprint of each array of 64-bit hashes: a bit is set where over half the hashes set it."""
    out = np.zeros(len(hashes), np.uint64)
    for i, row in enumerate(hashes):
        if row is None or not len(row):
            continue
        votes = np.zeros(64, np.int64)
        octets = np.ascontiguousarray(row, dtype="<i8").view(np.uint8).reshape(-1, 8)
        for start in range(0, len(octets), 1 << 16):
            votes += np.unpackbits(octets[start : start + (1 << 16)], axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[i] = np.packbits(votes * 2 > len(octets), bitorder="little").view("<u8")[0]
    return pd.Series(out.view(np.int64))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add column ``simhash`` (long) to documents with a ``text`` column.

    Null counts as empty. A text of fewer words than a shingle counts as one shingle; a text
    without words has fingerprint zero. Repeated shingles vote each time.
    """
    split = docs.withColumn("_words", words(ascii_lower(filled(F.col("text")))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (shingle_words - 1), F.lit(1)))
    hashed = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("_words", i, shingle_words), " ")))
    hashes = F.when(F.size("_words") > 0, hashed)
    return split.withColumn("simhash", _majority(hashes)).drop("_words")


def _embedded(fingerprint: Column) -> Column:
    """Each segment's count of set bits, in unary: 00, 01 or 11.

    In this form the Manhattan distance of two vectors is the bit count of their difference.
    """
    shifted = F.shiftrightunsigned(fingerprint, 1)
    even = F.lit(_EVEN_BITS)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(even)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(even)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cells(distance: int) -> list[int]:
    """Bit masks of all choices of three blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, _SEGMENTS, distance + 4).round().astype(int)
    blocks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values)


def _joined(group: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect all fingerprints of one block pair that are connected there.

    Walks outward from each fingerprint not yet reached, so n fingerprints give under n links
    whatever the number of close pairs.
    """
    prints = np.unique(group["simhash"].to_numpy()).view(np.uint64)
    some, both = prints | (prints >> np.uint64(1)), prints & (prints >> np.uint64(1))
    even = np.uint64(_EVEN_BITS)
    vectors = (some & even) | ((both & even) << np.uint64(1))
    left = np.arange(len(prints))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            here = front.pop()
            near = _bits(vectors[left] ^ vectors[here]) <= distance
            near[near] = _bits(prints[left[near]] ^ prints[here]) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                found.append((np.full(len(reached), prints[here]), prints[reached]))
                front.extend(reached)
    if not found:
        return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
    return pd.DataFrame({"a": a, "b": b})


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints in column ``simhash``.

    Two fingerprints are connected by these links exactly if a chain of fingerprints, each at
    most ``distance`` bits from the next, joins them.
    """
    vector = _embedded(F.col("simhash"))
    cells = F.array(*[F.struct(F.lit(i).alias("i"), vector.bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(_cells(distance))])
    placed = prints.select("simhash", F.explode(cells).alias("cell"))
    shared = placed.groupBy("cell").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("own")).alias("x"), F.greatest(other, F.col("own")).alias("y")),
    )
    dealt = (
        placed.join(shared.withColumn("blocks", blocks), "cell")
        .withColumn("own", own)
        .select("simhash", "cell", F.explode(pairs).alias("pair"))
    )
    return dealt.groupBy("cell", "pair").applyInPandas(lambda g: _joined(g, distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked.

    Returns doc_id, simhash and component_id, the smallest doc_id of the group. Fingerprints are
    reduced to distinct values first, so a large group of copies costs one row. Rows with a null
    doc_id keep their fingerprint's group; a repeated doc_id gives repeated rows.
    """
    marked = fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash").checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_links(distinct, distance))
    named = distinct.join(groups, distinct["simhash"] == groups["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("simhash", "component_id").checkpoint()
    return marked.join(classes, "simhash").select("doc_id", "simhash", "component_id")
