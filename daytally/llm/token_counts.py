"""Number of tokens of whole documents, without making their token ids.

A byte-level vocabulary first splits a text into pre-tokens (words with the space before them, numbers,
runs of other characters) and then codes each by itself. So each distinct pre-token of the corpus is
coded once, and a document's number of tokens is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from daytally.llm.text import filled
from daytally.session import new_workspace

#: How byte-level vocabularies split texts.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Code points that all versions of Unicode in use class alike; libraries follow different versions.
_SETTLED = regex.compile(r"[\0-\u0557\u2000-\u208e\u20a0-\ua7cd]*+")
#: A pre-token is held by every task if at least one in this many of the corpus is its copy.
HELD_SHARE = 1_000_000
#: Longer pre-tokens are never held; they are compared by their digest.
_KEY_BYTES = 64
#: Distinct pre-tokens that a task gathers before it hands them on.
_GATHERED = 200_000


def _splitter(tokenizer_json: str):
    """A function from a text to its pre-tokens, special tokens being pre-tokens of their own."""
    told = json.loads(tokenizer_json)
    split = told.get("pre_tokenizer") or {}
    added = told.get("added_tokens") or []
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or told.get("normalizer") or not plain:
        raise ValueError("only byte-level vocabularies without a normalizer can be counted")
    find = regex.compile(PRE_TOKENS).findall
    library = pre_tokenizers.ByteLevel(add_prefix_space=False)
    special = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in added) + ")") if added else None

    def pre_tokens(text: str) -> list[str]:
        if special is not None and special.search(text):
            parts = special.split(text)
            return [t for i, part in enumerate(parts) for t in ([part] if i % 2 else ordinary(part))]
        return ordinary(text)

    def ordinary(text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return find(text)
        return [text[start:end] for _, (start, end) in library.pre_tokenize_str(text)]

    return pre_tokens


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)


def _key(piece: Column) -> Column:
    """What stands for a pre-token in joins: itself, or its digest if it is long."""
    return F.when(F.octet_length(piece) <= _KEY_BYTES, piece).otherwise(F.concat(F.lit("\0"), F.sha2(piece, 256)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), filled(F.col("text")).alias("text"))


def count_pre_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(piece, uses) for each distinct pre-token of all texts."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pre_tokens, found = _splitter(tokenizer_json), Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(pre_tokens(text))
                if len(found) > _GATHERED:
                    yield pd.DataFrame({"piece": list(found), "uses": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"piece": pd.Series(list(found), dtype="str"), "uses": pd.Series(list(found.values()), dtype="int64")})

    parts = _texts(docs).select("text").mapInPandas(split, "piece string, uses long")
    return parts.groupBy("piece").agg(F.sum("uses").alias("uses"))


def tokens_per_piece(pieces: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``tokens``, the number of tokens of each row's ``piece``."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            coded = tokenizer.encode_batch_fast(batch.tolist(), add_special_tokens=False)
            yield pd.Series([len(c.ids) for c in coded], dtype="int64")

    return pieces.withColumn("tokens", F.pandas_udf(count, "long")("piece"))


def _sum_held(docs: DataFrame, tokenizer_json: str, held: dict[str, int]) -> DataFrame:
    """(doc_id, n_bytes, n, pieces, times): tokens of the held pre-tokens, and frequencies of the others."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokens = _splitter(tokenizer_json)
        for batch in batches:
            sizes, sums, pieces, times = [], [], [], []
            for text in batch["text"]:
                text = text.as_py()
                found = Counter(pre_tokens(text))
                others = {piece: n for piece, n in found.items() if piece not in held}
                sizes.append(len(text.encode()))
                sums.append(sum(n * held[piece] for piece, n in found.items() if piece in held))
                pieces.append(pa.array(others.keys(), pa.string()))
                times.append(pa.array(others.values(), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), _lists(pieces), _lists(times)],
                ["doc_id", "n_bytes", "n", "pieces", "times"],
            )

    return _texts(docs).mapInArrow(add_up, "doc_id long, n_bytes long, n long, pieces array<string>, times array<long>")


def _lists(arrays: list[pa.Array]) -> pa.Array:
    """A column of lists from one array for each row."""
    ends = [0, *accumulate(map(len, arrays))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(arrays))


def count_tokens(docs: DataFrame, tokenizer_json: str, held_share: int = HELD_SHARE) -> DataFrame:
    """Number of tokens (doc_id, n_bytes, n_tokens) of each whole document (doc_id, text).

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Special tokens written out in a
    text count as one token each, as the tokenizers library reads them by default; none is added. Null
    text is empty and has no tokens. Each row of ``docs`` is counted by itself, whether or not its doc_id
    is repeated or null; further columns are ignored.

    Every task holds the pre-tokens of which at least one in ``held_share`` of all is a copy; there are at
    most ``held_share`` of these. The others reach their documents by a join, in which no key is frequent.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "token-counts")
    tokens_per_piece(count_pre_tokens(docs, tokenizer_json), tokenizer_json).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    uses = pieces.agg(F.sum("uses")).first()[0] or 0
    is_held = (F.col("uses") * held_share >= uses) & (F.octet_length("piece") <= _KEY_BYTES)
    held = {row["piece"]: row["tokens"] for row in pieces.filter(is_held).collect()}

    summed = _sum_held(docs, tokenizer_json, held).withColumn("row", F.monotonically_increasing_id())
    summed.write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    others = stored.select("row", F.explode(F.arrays_zip("pieces", "times")).alias("found"))
    keyed = others.select("row", _key(F.col("found.pieces")).alias("key"), "found.times")
    joined = keyed.join(pieces.filter(~is_held).select(_key(F.col("piece")).alias("key"), "tokens"), "key")
    more = joined.groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more"))
    return stored.join(more, "row", "left").select(
        "doc_id", "n_bytes", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )
