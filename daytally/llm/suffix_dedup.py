"""Removal of passages that occur earlier in the corpus, byte by byte.

A byte goes if a string of ``width`` bytes covers it that also starts earlier: in a document with a
smaller doc_id, or before in the same document. Every string belongs to an anchor (see
``anchors``), and neighbouring strings share one, so equal passages meet through few rows:

1. Runs of strings around an anchor are hashed. Of equal runs all but the earliest go whole.
2. What is left to compare are runs with the same anchor but different surroundings, at the edges of
   shared passages. Their texts are fetched, and the suffixes from their anchors on are sorted.
   Suffixes are compared through hashes of their prefixes: binary search finds their common
   extension, so a comparison takes a logarithmic number of steps. Strings are equal if their parts
   from the anchor on are neighbours in that order with a long enough extension and their parts
   before it are equal. What the hashes call equal is confirmed on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.anchors import GRAM, anchors, prefix_hashes, range_hashes
from daytally.llm.text import filled
from daytally.session import new_workspace

#: Runs of one anchor text that are sorted in one task. Anchor texts with more are compared string by
#: string in a shuffle, where no task holds them all.
SORTED_TOGETHER = 5_000
_REMEMBERED = 500_000
_RUN = "gram long, context long, doc_id long, mark short, start int, strings short, lead short"


def _runs(width: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of all texts. Of runs equal within a task, only the earliest so far is compared further."""
        earliest: dict[tuple[int, int], tuple[int, int, int]] = {}
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            grams: list[int] = []
            contexts: list[int] = []
            copies: list[int] = []
            found = [np.empty((3, 0), np.int64)]
            sizes = []
            for doc_id, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"]):
                raw = text.encode()
                runs = np.stack(anchors(np.frombuffer(raw, np.uint8), width))
                found.append(runs)
                sizes.append(runs.shape[1])
                for at, first, last in runs.T.tolist():
                    gram, context = key = digest(raw[at : at + GRAM]), digest(raw[first : last + width], at - first)
                    here = (doc_id, mark, first)
                    known = earliest.setdefault(key, here)
                    if known < here:
                        copies.append(len(grams))
                    elif here < known:
                        earliest[key] = here
                    grams.append(gram)
                    contexts.append(context)
                if len(earliest) > _REMEMBERED:
                    earliest.clear()
            at, first, last = np.concatenate(found, 1)
            frame = pd.DataFrame(
                {
                    "gram": np.array(grams, np.uint64).view(np.int64),
                    "context": np.array(contexts, np.uint64).view(np.int64),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                    "mark": np.repeat(batch["mark"].to_numpy(), sizes),
                    "start": first,
                    "strings": last - first + 1,
                    "lead": at - first,
                }
            )
            goes = np.zeros(len(frame), bool)
            goes[copies] = True
            frame["lead"] = frame["lead"].mask(goes, -1)
            # Copies found here are done; their keys only spread them over all tasks.
            frame["gram"] = frame["gram"].mask(goes, frame["context"] ^ frame["doc_id"])
            yield frame

    return find


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From runs sorted by gram, context and place: copies (lead -1), and the earliest run of each
    context where a gram has several contexts."""
    waiting = None  # the first run of a gram, of which no other context has come yet
    gram = context = None
    for batch in batches:
        whole = batch["lead"].to_numpy() < 0
        yield batch[whole]
        runs = batch[~whole]
        if not len(runs):
            continue
        grams, contexts = runs["gram"].to_numpy(), runs["context"].to_numpy()
        opens = np.append(gram is None or grams[0] != gram, grams[1:] != grams[:-1])
        new = opens | np.append(context is None or contexts[0] != context, contexts[1:] != contexts[:-1])
        gram, context = grams[-1], contexts[-1]
        yield runs[~new].assign(lead=-1)
        starts, opens = runs[new], opens[new]
        if len(starts):
            if waiting is not None and not opens[0]:
                yield waiting
            yield starts[~opens | np.append(~opens[1:], False)]
            waiting = starts.iloc[[-1]] if opens[-1] else None


def _common(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = range_hashes(hashes, a, middle) == range_hashes(hashes, b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(codes: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Order of the suffixes (start, length) by mergesort; all pairs of runs are merged at once."""

    def before(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        most = np.minimum(lengths[a], lengths[b])
        common = _common(hashes, starts[a], starts[b], most)
        ended = common == most
        x = codes[np.minimum(starts[a] + common, len(codes) - 1)]
        y = codes[np.minimum(starts[b] + common, len(codes) - 1)]
        shorter = (lengths[a] < lengths[b]) | ((lengths[a] == lengths[b]) & or_equal)
        return np.where(ended, shorter, x < y)

    n, width = len(starts), 1
    order, place = np.arange(n), np.arange(n)
    while width < n:
        run = place // width
        left = run % 2 == 0
        other = np.where(left, run + 1, run - 1) * width
        low = np.minimum(other, n)
        high = np.minimum(other + width, n)
        first = low.copy()
        while (low < high).any():
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            # Of equal suffixes, those of the left run come first.
            goes = before(order[middle], order[open_], ~left[open_])
            low[open_], high[open_] = np.where(goes, middle + 1, low[open_]), np.where(goes, high[open_], middle)
        merged = np.empty(n, np.int64)
        merged[run // 2 * 2 * width + place % width + low - first] = order
        order, width = merged, 2 * width
    return order


def repeated_strings(runs: pd.DataFrame, width: int) -> pd.DataFrame:
    """Spans covered by strings that an earlier run of the table has too.

    ``runs`` has doc_id, mark, start, strings, lead and bytes, and holds all runs of its anchors.
    """
    runs = runs.sort_values(["doc_id", "mark", "start"], ignore_index=True)
    parts = runs["bytes"].tolist()
    codes = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.cumsum(sizes) - sizes
    hashes, lead = prefix_hashes(codes), runs["lead"].to_numpy().astype(np.int64)
    at, rest = begins + lead, sizes - lead
    order = suffix_order(codes, hashes, at, rest)
    extension = _common(hashes, at[order[:-1]], at[order[1:]], np.minimum(rest[order[:-1]], rest[order[1:]]))

    strings = runs["strings"].to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(runs)), strings)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    ahead = lead[owner] - nth  # bytes of the string before its anchor
    rank = np.empty(len(runs), np.int64)
    rank[order] = np.arange(len(runs))
    # Suffixes that agree for at least the string's part from the anchor on form a stretch of the order.
    stretch = np.zeros(len(owner), np.int64)
    for before in np.unique(ahead):
        chosen = ahead == before
        stretch[chosen] = np.append(0, np.cumsum(extension < width - before))[rank[owner[chosen]]]
    begin = begins[owner] + nth
    lefts = range_hashes(hashes, begin, ahead)
    by = np.lexsort((owner, lefts, stretch, ahead))
    same = (np.diff(ahead[by]) == 0) & (np.diff(stretch[by]) == 0) & (np.diff(lefts[by]) == 0)
    a, b = begin[by[:-1][same]], begin[by[1:][same]]
    for start in range(0, len(a), 100_000):
        reach = np.arange(width)
        x, y = a[start : start + 100_000, None] + reach, b[start : start + 100_000, None] + reach
        if not (codes[x] == codes[y]).all():
            raise ArithmeticError("two different strings have equal hashes")
    again = np.sort(by[1:][same])
    run_of, from_ = owner[again], runs["start"].to_numpy()[owner[again]] + nth[again]
    first = np.flatnonzero((np.diff(run_of, prepend=-1) != 0) | (np.diff(from_, prepend=-1) != 1))
    last = np.append(first[1:], len(again))[: len(first)] - 1
    found = runs[["doc_id", "mark"]].iloc[run_of[first]]
    return found.assign(start=from_[first], end=from_[last] + width)


def _compared(width: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare runs sorted by gram; a gram's runs are kept together."""
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) > SORTED_TOGETHER:
                grams = held["gram"].to_numpy()[: SORTED_TOGETHER + 1]
                end = np.flatnonzero(grams[1:] != grams[:-1])[-1] + 1
                yield repeated_strings(held[:end], width)
                held = held[end:]
        if held is not None and len(held):
            yield repeated_strings(held, width)

    return compare


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the spans out of the texts."""
    for batch in batches:
        rows = []
        for doc_id, body, spans in zip(batch["doc_id"], batch["body"], batch["spans"]):
            kept, at, removed, runs, reached = [], 0, 0, 0, -1
            for start, end in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
                runs += start > reached
                if start > at:
                    kept.append(body[at:start])
                removed += max(end - max(start, at), 0)
                at = reached = max(at, end)
            rows.append((doc_id, len(body), removed, runs, b"".join([*kept, body[at:]])))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def _repeated_one_by_one(runs: DataFrame, width: int) -> DataFrame:
    """Spans of strings that an earlier run has too, found by grouping the strings themselves."""
    strings = runs.select(
        "doc_id", "mark", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("nth")
    )
    strings = strings.select(
        F.substring(F.col("bytes"), F.col("nth") + 1, F.lit(width)).alias("string"),
        F.struct("doc_id", "mark", (F.col("start") + F.col("nth")).alias("start")).alias("place"),
    )
    earliest = strings.groupBy("string").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return strings.join(earliest, "string").filter(F.col("place") > F.col("first")).select("place.*", (F.col("place.start") + width).alias("end"))


def drop_repeated_passages(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove from documents (doc_id, text) every byte that an earlier string of ``width`` bytes covers.

    Strings are compared as they stand in the input, and matches never cross documents. Returns
    doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (the remaining bytes, which may
    no longer be whole characters). Null text is empty. Rows with a null doc_id are neither compared
    nor changed. Rows that repeat a doc_id are separate documents in a fixed order if their texts
    differ; equal rows count as one document. ``width`` must be between 32 and 200.
    """
    if not GRAM <= width <= 200:
        raise ValueError("width must be between 32 and 200")
    spark = docs.sparkSession
    folder = new_workspace(spark, "passages")
    text = filled(F.col("text"))
    mark = F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).cast("short").alias("mark")
    keyed = docs.filter("doc_id is not null").select("doc_id", mark, text.alias("text"))

    found = keyed.mapInPandas(_runs(width), _RUN)
    by_gram = found.repartition("gram").sortWithinPartitions("gram", "context", "doc_id", "mark", "start")
    by_gram.mapInPandas(_edges, _RUN).drop("context").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    end = (F.col("start") + F.col("strings") + (width - 1)).alias("end")
    copies = runs.filter("lead < 0").select("doc_id", "mark", "start", end)

    crowded = runs.filter("lead >= 0").groupBy("gram").count().filter(F.col("count") > SORTED_TOGETHER)
    edges = runs.filter("lead >= 0").join(crowded, "gram", "left")
    wanted = edges.groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("gram", "start", "strings", "lead", F.col("count").isNotNull().alias("crowded"))).alias("runs")
    )
    texts = keyed.select("doc_id", "mark", F.col("text").cast("binary").alias("body"))
    cut = F.transform(
        "runs", lambda r: r.withField("bytes", F.substring(F.col("body"), r["start"] + 1, r["strings"] + (width - 1)))
    )
    pieces = texts.join(wanted, ["doc_id", "mark"]).select("doc_id", "mark", F.inline(cut))
    spans = "doc_id long, mark short, start int, end int"
    sorted_ = pieces.filter("not crowded").drop("crowded").repartition("gram").sortWithinPartitions("gram")
    near = sorted_.mapInPandas(_compared(width), spans)

    removed = copies.union(near)
    if crowded.head(1):
        removed = removed.union(_repeated_one_by_one(pieces.filter("crowded"), width))
    removed = removed.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    compared = texts.join(removed, ["doc_id", "mark"], "left").select("doc_id", "body", "spans").mapInPandas(_without, result)
    body = text.cast("binary")
    zero = F.lit(0).cast("long")
    unnamed = docs.filter("doc_id is null").select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), body.alias("kept")
    )
    return compared.union(unnamed)
