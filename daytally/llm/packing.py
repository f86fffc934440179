"""Packing of tokenized documents into sequences of fixed capacity with little padding.

Documents longer than a sequence are cut. The pieces are then packed by their lengths alone:
from the histogram of lengths, whose size depends only on the capacity, a few thousand packing
patterns are worked out on the driver. A pattern says which lengths share a sequence and how
often it is used. Each piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.text import filled
from daytally.llm.wordids import WordIds
from daytally.session import new_workspace

#: Pieces of one length are ranked in groups of about this many.
_RANKED_TOGETHER = 200_000
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Token ids of whole documents (doc_id, text), cut into pieces of at most ``capacity`` ids.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens don't span white space.
    Every document ends with ``end_id``; null text is empty, so it has that id alone. Returns
    doc_id, start (ids of the document before the piece), length, doc_tokens (ids of the whole
    document) and ids (little-endian unsigned 32-bit numbers). Each row of ``docs`` is a document
    of its own, whether or not its doc_id is repeated or null.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds.of(tokenizer_json)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], known.ids(batch["text"])):
                ids += end
                total = len(ids) // 4
                rows += [
                    (doc_id, at, min(capacity, total - at), total, ids[4 * at : 4 * (at + capacity)])
                    for at in range(0, total, capacity)
                ]
            pieces = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
            yield pieces.astype({"doc_id": "Int64"})

    return docs.select("doc_id", filled(F.col("text")).alias("text")).mapInPandas(cut, _PIECES)


class Slot(NamedTuple):
    """Where the pieces of one length ranked from ``first`` to before ``end`` go.

    ``together`` consecutive pieces share a sequence, side by side from ``offset`` on; the first
    of these sequences is number ``sequence``.
    """

    length: int
    first: int
    end: int
    together: int
    sequence: int
    offset: int


def packing_slots(histogram: dict[int, int], capacity: int) -> list[Slot]:
    """Pack a histogram {length: number of pieces} into sequences, shortest pack first.

    Lengths are placed from the longest to the shortest. Each goes to the open pattern with the
    most room, that is the shortest pack, as often as it fits; a pattern used more often than
    there are pieces is split in two. What fits nowhere opens a pattern, with as many pieces of that
    length side by side as a sequence holds.
    """
    open_patterns: list[tuple[int, int, int, tuple[tuple[int, int], ...]]] = []
    closed: list[tuple[int, tuple[tuple[int, int], ...]]] = []
    serial = 0

    def put(room: int, uses: int, parts: tuple[tuple[int, int], ...]) -> None:
        nonlocal serial
        if uses and room:
            serial += 1
            heapq.heappush(open_patterns, (-room, serial, uses, parts))
        elif uses:
            closed.append((uses, parts))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed = []
        while left:
            if open_patterns and -open_patterns[0][0] >= length:
                room, _, uses, parts = heapq.heappop(open_patterns)
                room = -room
            else:
                room, uses, parts = capacity, max(left // (capacity // length), 1), ()
            together = min(room // length, -(-left // uses))
            used = min(uses, left // together)
            left -= used * together
            placed.append((room - together * length, used, (*parts, (length, together))))
            put(room, uses - used if parts else 0, parts)
        for pattern in placed:
            put(*pattern)

    ranks: dict[int, int] = {}
    slots, sequence = [], 0
    for uses, parts in closed + [(uses, parts) for _, _, uses, parts in open_patterns]:
        offset = 0
        for length, together in parts:
            first = ranks.get(length, 0)
            ranks[length] = first + uses * together
            slots.append(Slot(length, first, ranks[length], together, sequence, offset))
            offset += length * together
        sequence += uses
    return slots


def pack(pieces: DataFrame, capacity: int = 4096, key: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Assign each piece a place: adds ``sequence_id`` and ``offset`` (long).

    ``pieces`` has length (1 to ``capacity``) and the columns ``key``, whose order decides which pieces of a
    length come first; it may have further columns. It is read twice, so store it first if it is costly to
    compute. Pieces of a sequence follow each other without gaps from offset 0. An empty table gives an empty
    result.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    groups = max(histogram.values(), default=0) // _RANKED_TOGETHER + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    first = sizes.select(F.col("length").alias("_length"), F.col("_group").alias("_of"), before.alias("_before"))
    in_group = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*key)) - 1
    ranked = (
        dealt.withColumn("_rank", in_group)
        .join(first, (F.col("length") == F.col("_length")) & (F.col("_group") == F.col("_of")))
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    # The slots depend on the capacity, not on the number of documents.
    schema = "_slot long, _first long, _end long, _together long, _sequence long, _offset long"
    slots = F.broadcast(spark.createDataFrame([tuple(slot) for slot in packing_slots(histogram, capacity)], schema))
    here = (F.col("length") == F.col("_slot")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(slots, here).select(
        *pieces.columns,
        (F.col("_sequence") + F.expr("(_rank - _first) div _together")).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_together") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize documents and pack them; see ``tokenize_documents`` and ``pack``.

    Pieces are packed in the order of ``docs``, so copies of a document that stand apart there don't share
    a sequence just for being copies. Their ids stay out of the ranking.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "packing")
    pieces = tokenize_documents(docs, tokenizer_json, end_id, capacity).withColumn("piece", F.monotonically_increasing_id())
    pieces.write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    pack(stored.select("piece", "length"), capacity, ("piece",)).drop("length").write.parquet(f"{folder}/places")
    return stored.join(spark.read.parquet(f"{folder}/places"), "piece").drop("piece")
