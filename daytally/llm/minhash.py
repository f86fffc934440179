"""Compact fingerprints of documents whose agreement estimates how many word shingles they share.

One-permutation MinHash: every shingle is hashed once; the top bits choose one of 512 bins and
each bin keeps its smallest hash. An empty bin borrows from a filled one, chosen by a random
order of bins that is fixed for each bin (optimal densification), so that two documents borrow
alike. Only the four lowest bits of each bin are stored. Bins that agree by chance are corrected
for when fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.llm.text import filled, words

SHINGLE_WORDS = 5
_BIN_BITS = 9
_BINS = 1 << _BIN_BITS
_STORED_BITS = 4
#: Neighbouring documents are kept together in groups of about this many, in at most so many groups.
_TOGETHER, _MOST_GROUPS = 2000, 10_000

_DICE = np.random.default_rng(20_000)
#: For each bin, the order in which it asks the bins for a value if it is empty, and each bin's turn.
_ASKED = np.stack([_DICE.permutation(_BINS) for _ in range(_BINS)])
_TURNS = np.argsort(_ASKED, axis=1).astype(np.uint16)
_OWN = _DICE.integers(0, 1 << 63, _BINS, dtype=np.uint64)
_FACTORS = _DICE.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _lenders(is_full: np.ndarray) -> np.ndarray:
    """For each empty bin, the first full bin that it asks."""
    full, empty = np.flatnonzero(is_full), np.flatnonzero(~is_full)
    if len(full) < 32:  # nearly all would be asked
        return full[_TURNS[np.ix_(empty, full)].argmin(1)]
    lenders = np.zeros(len(empty), np.int64)
    left, turn = np.arange(len(empty)), 0
    while len(left):
        asked = _ASKED[empty[left], turn]
        found = is_full[asked]
        lenders[left[found]] = asked[found]
        left, turn = left[~found], turn + 1
    return lenders


def _print_of(word_hashes: np.ndarray) -> str:
    """Fingerprint of a text given the 64-bit hashes of its words in order."""
    n = len(word_hashes)
    width = min(n, SHINGLE_WORDS)
    shingles = np.full(max(n - SHINGLE_WORDS, 0) + 1, width, np.uint64)
    for i in range(width):
        shingles += word_hashes[i : i + len(shingles)] * _FACTORS[i]
    shingles = np.sort(_mixed(shingles))
    bins = (shingles >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    smallest = np.zeros(_BINS, np.uint64)
    smallest[bins[first]] = shingles[first]
    is_full = np.zeros(_BINS, bool)
    is_full[bins[first]] = True
    if len(first) < _BINS:
        smallest[~is_full] = smallest[_lenders(is_full)]
    # Each bin stores other bits of a value, so that a value lent to many bins agrees by chance in few.
    low = (_mixed(smallest ^ _OWN) & np.uint64((1 << _STORED_BITS) - 1)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes().hex()


@F.pandas_udf(T.StringType())
def _prints(word_hashes: pd.Series) -> pd.Series:
    return word_hashes.map(lambda row: _print_of(np.ascontiguousarray(row, dtype="<i8").view(np.uint64)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as 512 hexadecimal digits, one a bin.

    Null counts as empty. A text of fewer than five words is one shingle. Equal sequences of words
    give equal fingerprints.
    """
    return _prints(F.transform(words(filled(text)), lambda word: F.xxhash64(word)))


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of common shingles of two fingerprints, from 0 to 1; null if one is null."""
    chance = 2.0**-_STORED_BITS

    def compare(x: str | None, y: str | None) -> float | None:
        if x is None or y is None:
            return None
        same = np.mean(np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8))
        return float(max(0.0, (same - chance) / (1 - chance)))

    return pd.Series([compare(x, y) for x, y in zip(a, b)], dtype="float64")


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Put each document beside the next one in descending doc_id; after the last comes the first.

    Adds ``group``, ``guest`` and ``at``: within a group, rows ordered by guest, then by descending
    doc_id, are neighbours. The document that follows a group's last one is added to it as a guest, to be
    dropped after use. ``at`` orders roughly: very large ids may share a value, and then all of them are
    guests. Rows with a null doc_id come last; rows that repeat a doc_id are neighbours.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("at", F.coalesce(-F.col("doc_id").cast("double"), F.lit(2.0**64)))
    groups = min(docs.count() // _TOGETHER + 1, _MOST_GROUPS)
    cuts = keyed.approxQuantile("at", [i / groups for i in range(1, groups)], 0.2 / groups) if groups > 1 else []
    splits = [-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    grouped = Bucketizer(splits=splits, inputCol="at", outputCol="group").transform(keyed)
    heads = sorted(tuple(row) for row in grouped.groupBy("group").agg(F.min("at")).collect())
    hosts = [(at, heads[i - 1][0]) for i, (_, at) in enumerate(heads)]
    visits = F.broadcast(spark.createDataFrame(hosts, "_at double, _host double"))  # one row a group
    stays = F.array(F.struct(F.col("group"), F.lit(False).alias("guest")))
    both = F.array(F.struct(F.col("group"), F.lit(False).alias("guest")), F.struct(F.col("_host").alias("group"), F.lit(True).alias("guest")))
    return (
        grouped.join(visits, F.col("at") == F.col("_at"), "left")
        .withColumn("_stay", F.explode(F.when(F.col("_host").isNull(), stays).otherwise(both)))
        .select(*docs.columns, "at", "_stay.group", "_stay.guest")
    )


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compare each document (doc_id, text) with an edited version and with its neighbour.

    The edited text has its last third replaced by the beginning of the next document in
    descending doc_id. Returns doc_id, n_chars, edited (text), fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    order = Window.partitionBy("group").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    beside = with_neighbours(docs.select("doc_id", filled(F.col("text")).alias("text")))
    n_chars, cut = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - cut), F.substring(F.col("_next"), F.lit(1), cut))
    printed = (
        beside.withColumn("_next", F.lead("text").over(order))
        .withColumn("edited", F.coalesce(edited, F.lit("")))
        .withColumn("n_chars", n_chars.cast("long"))
        .withColumn("fingerprint", fingerprint(F.col("text")))
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .withColumn("_next_print", fingerprint(F.col("_next")))
    )
    return printed.filter("not guest").select(
        "doc_id",
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "_next_print").alias("near_next"),
    )
