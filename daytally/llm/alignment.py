"""Alignment of two tokenizers over a corpus: which tokens of one stand where which of the other do.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same byte, a group ends; all tokens of
a group are linked with each other. How many documents link a pair of ids is counted by external spill
counting: every task writes its pairs as sorted, compressed runs, dealt by a radix of the first id. Runs are
merged over a heap, a bounded number at a time, until one is left for each radix. The last merge meets the pairs
by their first id, so it also knows each id's highest count as it goes. The counts then stream back along
the runs to the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daytally.llm.text import filled
from daytally.llm.wordids import byte_letters
from daytally.session import new_workspace

#: Runs are dealt by the first id modulo this.
RADIX = 256
#: Runs merged at once.
FAN_IN = 1024
#: Documents are aligned together up to about this many characters.
TOGETHER = 1_000_000
#: Words a worker remembers, and the length of the longest.
_REMEMBERED, _LONGEST = 100_000, 64
#: New words are encoded joined, this many at a time.
_JOINED = 50
#: Whether a character with these last two bytes in UTF-8 may be white space.
_WHITE = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x3001))):
    _WHITE[tuple(_space.encode()[-2:]) if _space > "\x7f" else (slice(None), ord(_space))] = True


def pack_run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs (first id << 32 | second id) and their counts as compressed bytes."""
    steps = np.diff(pairs, prepend=np.uint64(0))
    return zstandard.compress(steps.astype("<u8").tobytes() + counts.astype("<u8").tobytes(), 3)


def unpack_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.decompress(run), "<u8").reshape(2, -1)
    return np.cumsum(steps, dtype=np.uint64), counts


def merge_runs(runs: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs of all runs in order, each once with the sum of its counts."""
    streams = [zip(*(column.tolist() for column in unpack_run(run))) for run in runs]
    for pair, same in groupby(heapq.merge(*streams), key=itemgetter(0)):
        yield pair, sum(count for _, count in same)


def _merged(runs: Iterable[bytes]) -> bytes:
    found = np.fromiter(chain.from_iterable(merge_runs(runs)), np.uint64).reshape(-1, 2)
    return pack_run(found[:, 0], found[:, 1])


def best_counts(run: bytes) -> np.ndarray:
    """For each pair of a whole run, whether its count is the highest of its first id."""
    pairs, counts = unpack_run(run)
    if not len(pairs):
        return np.zeros(0, bool)
    first = np.flatnonzero(np.diff(pairs >> np.uint64(32), prepend=np.uint64(2**63)))
    highest = np.maximum.reduceat(counts, first)
    return counts == np.repeat(highest, np.diff(np.append(first, len(pairs))))


def split_words(texts: list[str], apart: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, and how many there are up to the end of each text; whole texts unless ``apart``.

    Texts that aren't empty begin with a space. So does every word: it begins at a space that doesn't follow
    white space. Spaces at the end of a text belong to its last word.
    """
    whole = [text.encode() for text in texts]
    sizes = np.array([len(w) for w in whole], np.int64)
    ends = np.cumsum(sizes)
    content = b"".join(whole)
    starts = first = (ends - sizes)[sizes > 0]
    if apart and content:
        data = np.frombuffer(content, np.uint8)
        spaces = np.flatnonzero(data == 32)
        last = ends - sizes + [len(w.rstrip(b" ")) for w in whole]  # where the spaces at the end begin
        begins = ~_WHITE[data[spaces - 2], data[spaces - 1]] & (spaces < last[np.searchsorted(ends, spaces, "right")])
        begins[np.searchsorted(spaces, first)] = True
        starts = spaces[begins]
    offsets = np.append(starts, len(content)).astype("<i8")
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
    return words, np.searchsorted(starts, ends)


def _spelled(items: pa.Array, places: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The items at these places one after another, and where each of them ends."""
    _, ends, content = items.take(pa.array(places)).buffers()
    return np.frombuffer(ends, "<i8")[1 : len(places) + 1], content.to_pybytes() if content else b""


class Aligner:
    """Groups of a byte-level tokenizer (A) and a piece tokenizer (B), remembered by word."""

    def __init__(self, bytes_json: str, pieces_model: bytes):
        self.a = Tokenizer.from_str(bytes_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces_model)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(False).items():
            bytes_a[i] = bytes(map(byte_of.get, token)) if set(token) <= byte_of.keys() else b""
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        # Every id with what may follow it where groups are written out. Tokens of B are told apart by a full stop.
        written = [f"{i}{mark}".encode() for i in range(max(len(bytes_a), len(pieces))) for mark in ",|.;"]
        self.written = pa.array(written, pa.large_binary())
        # Words can be cut apart only if no piece reaches from one into the next.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _aligned(self, texts: list[str], joined: int = 1) -> list[tuple | None]:
        """Alignment of texts that each begin with a space. Words may be encoded ``joined`` at a time."""
        parts = [texts[i : i + joined] for i in range(0, len(texts), joined)]
        lines = ["".join(part) for part in parts]
        coded = [c.ids for c in self.a.encode_batch_fast(lines, add_special_tokens=False)]
        return self._groups(parts, coded, self.b.encode([line[1:] for line in lines], num_threads=1))

    def _groups(self, parts: list[list[str]], coded: list[list[int]], pieces: list[list[int]]) -> list[tuple | None]:
        """(groups written out, their links) of each text, from the tokens of each part; None where bytes differ."""
        if not parts:
            return []
        whole = [text.encode() for text in chain.from_iterable(parts)]
        ends = np.cumsum([len(w) for w in whole])
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (coded, pieces))
        (ends_a, told_a), (ends_b, told_b) = _spelled(self.bytes_a, a), _spelled(self.bytes_b, b)
        same = told_a == told_b == b"".join(whole)
        if same:
            until_a, until_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)  # the last token of each text
            same = (ends_a[until_a] == ends).all() and (ends_b[until_b] == ends).all()
        if not same:
            half = len(parts) // 2
            if half:
                some = (slice(half), slice(half, None))
                return [g for p in some for g in self._groups(parts[p], coded[p], pieces[p])]
            return self._aligned(parts[0]) if len(parts[0]) > 1 else [None]

        place = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[place] == ends_a)  # the last token of each group
        last_b = place[last_a]
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        group_a, group_b = (np.repeat(np.arange(len(last_a)), n) for n in (in_a, in_b))
        # Each token of A meets the tokens of B in its group, one after another.
        meets = in_b[group_a]
        start = (last_b - in_b + 1)[group_a] - (np.cumsum(meets) - meets)
        links = (np.repeat(a, meets) << 32 | b[np.arange(meets.sum()) + np.repeat(start, meets)]).astype("<u8").tobytes()
        # Written out, the tokens of a group stand side by side, those of A first.
        marks = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.full(len(b), 2)
        mark_a[last_a], mark_b[last_b] = 1, 3
        marks[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 4 * a + mark_a
        marks[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 4 * b + mark_b
        ends_marks, text = _spelled(self.written, marks)

        ends_text = ends_marks[until_a + until_b + 1].tolist()
        ends_links = (8 * np.cumsum(in_a * in_b)[group_a[until_a]]).tolist()
        return [(text[s:e], links[p:q]) for s, e, p, q in zip([0, *ends_text], ends_text, [0, *ends_links], ends_links)]

    def _learn(self, words: list[str]) -> None:
        """Remember the alignment of new words."""
        # White space at the end of a word would be cut otherwise if another word followed.
        closed = [word for word in words if not word[-1].isspace()] if self.by_word else []
        rest = list(set(words).difference(closed))
        self.known.update(zip(closed, self._aligned(closed, _JOINED)))
        self.known.update(zip(rest, self._aligned(rest)))

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """(tokens of A, of B, groups, groups as text, links) of each text with a space put before it.

        None for empty texts and if bytes differ.
        """
        words, until = split_words([" " + text if text else "" for text in texts], self.by_word)
        coded = words.dictionary_encode()
        distinct, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.known) > _REMEMBERED:  # keep what is still in use
            self.known = {word: self.known[word] for word in distinct if word in self.known}
        new = [word for word in distinct if word not in self.known]
        self._learn(new)
        found = [self.known[word] for word in distinct]
        for word in new:
            if len(word) > _LONGEST:
                del self.known[word]

        unlike = np.array([one is None for one in found], bool)
        failed = set(np.searchsorted(until, np.flatnonzero(unlike[places]), "right").tolist())
        # The groups and the links of all words, one after another, and where those of each text end.
        columns = []
        for column in zip(*(one or (b"", b"") for one in found)):
            ends, content = _spelled(pa.array(column, pa.large_binary()), places)
            columns.append((np.append(0, ends)[np.append(0, until)].tolist(), content))
        for i, (text, n_words) in enumerate(zip(texts, np.diff(until, prepend=0).tolist())):
            if i in failed:
                whole = self._aligned([" " + text])[0] if n_words > 1 else None
            else:
                whole = tuple(content[ends[i] : ends[i + 1]] for ends, content in columns) if n_words else None
            if whole is None:
                yield None
                continue
            groups, links = whole
            n = groups.count(b"|")
            yield n + groups.count(b","), n + groups.count(b"."), n, groups[:-1].replace(b".", b","), links


@lru_cache(maxsize=1)
def _aligner(bytes_json: str, pieces_model: bytes) -> Aligner:
    return Aligner(bytes_json, pieces_model)


_COUNTED = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT = pa.struct(
    [("doc_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTED], ("groups_sha256", pa.string()), ("n_pairs", pa.int64())]
)
_BATCH = pa.schema(
    [
        ("documents", pa.list_(_DOCUMENT)),
        ("links", pa.binary()),
        ("runs", pa.list_(pa.struct([("radix", pa.int32()), ("run", pa.binary())]))),
    ]
)
_BATCH_DDL = (
    "documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, "
    "n_pairs: long>>, links binary, runs array<struct<radix: int, run: binary>>"
)


def _batch(doc_ids: list, found: list[tuple | None]) -> pa.RecordBatch:
    """What is stored of documents aligned together: their numbers, their links and the runs of their pairs.

    A link names its pair by the pair's place in the runs, one after another in order of radix.
    """
    documents, pairs, times = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for doc_id, one in zip(doc_ids, found):
        if one is None:
            documents.append(dict.fromkeys(_COUNTED, 0) | {"doc_id": doc_id, "groups_sha256": "", "n_pairs": 0})
            continue
        n_a, n_b, n_groups, groups, links = one
        distinct, n = np.unique(np.frombuffer(links, "<u8"), return_counts=True)
        pairs.append(distinct)
        times.append(n)
        numbers = (doc_id, n_a, n_b, n_groups, len(links) // 8, sha256(groups).hexdigest(), len(distinct))
        documents.append(dict(zip([field.name for field in _DOCUMENT], numbers)))
    together, at, holding = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    radix = (together >> np.uint64(32)) % np.uint64(RADIX)
    order = np.argsort(radix, kind="stable")
    place = np.empty(len(order), "<u4")
    place[order] = np.arange(len(order))
    ends = np.searchsorted(radix[order], np.arange(RADIX + 1))
    runs = [
        {"radix": r, "run": pack_run(together[order[start:end]], holding[order[start:end]])}
        for r, (start, end) in enumerate(zip(ends, ends[1:]))
        if end > start
    ]
    links = zstandard.compress(place[at].tobytes() + np.concatenate(times).astype("<u4").tobytes(), 3)
    return pa.RecordBatch.from_pylist([{"documents": documents, "links": links, "runs": runs}], _BATCH)


def align_batches(docs: DataFrame, bytes_json: str, pieces_model: bytes, together: int = TOGETHER) -> DataFrame:
    """Align all documents; one row for up to about ``together`` characters of text (or one longer text)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(bytes_json, pieces_model)
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > together:
                    yield _batch(doc_ids, list(aligner.align(texts)))
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield _batch(doc_ids, list(aligner.align(texts)))

    return docs.select(F.col("doc_id").cast("long"), filled(F.col("text")).alias("text")).mapInArrow(align, _BATCH_DDL)


def count_pairs(runs: DataFrame, batches: int, fan_in: int = FAN_IN) -> DataFrame:
    """One run (radix, run) for each radix with the counts of all runs (batch, radix, run).

    At most about ``fan_in`` runs are merged at once, in as many passes as that takes.
    """

    def merge(gathered: pd.Series) -> pd.Series:
        return pd.Series([_merged(some) for some in gathered], dtype="object")

    groups = max(-(-batches // fan_in), 1)
    level = runs.select("radix", F.pmod(F.xxhash64("batch"), F.lit(groups)).alias("group"), "run")
    while True:
        gathered = level.groupBy("radix", "group").agg(F.collect_list("run").alias("runs"))
        level = gathered.select("radix", "group", F.pandas_udf(merge, "binary")("runs").alias("run"))
        if groups <= 1:
            return level.select("radix", "run")
        groups = -(-groups // fan_in)
        level = level.withColumn("group", F.col("group") % groups)


def send_back(runs: DataFrame, whole: DataFrame, batches: int, fan_in: int = FAN_IN) -> DataFrame:
    """Corpus-wide counts of each run's pairs: (batch, radix, counts), twice the count plus one if it is the best."""

    def answer(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for radix, run, asking in zip(frame["radix"], frame["run"], frame["asking"]):
                pairs, counts = unpack_run(run)
                told = 2 * counts + best_counts(run)
                replies = [told[np.searchsorted(pairs, unpack_run(one["run"])[0])].tobytes() for one in asking]
                packed = [zstandard.compress(reply, 3) for reply in replies]
                yield pd.DataFrame({"batch": [one["batch"] for one in asking], "radix": radix, "counts": packed})

    groups = max(-(-batches // fan_in), 1)
    asking = runs.groupBy("radix", F.pmod(F.xxhash64("batch"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("batch", "run")).alias("asking")
    )
    spread = whole.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return asking.join(spread, ["radix", "group"]).mapInPandas(answer, "batch long, radix int, counts binary")


def align_tokenizers(
    docs: DataFrame, bytes_json: str, pieces_model: bytes, fan_in: int = FAN_IN, together: int = TOGETHER
) -> DataFrame:
    """How two tokenizers cut each whole document (doc_id, text), and how usual their links are in the corpus.

    ``bytes_json`` is the content of a byte-level tokenizer file (A), ``pieces_model`` that of a SentencePiece
    model which puts a space before a text (B); A gets the same space. Strings of special tokens are plain
    text. Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is held by as many
    documents as any pair of its A id), count_sum (documents that hold the link's pair, summed over links) and
    groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2``). Null and empty texts have no tokens, nor have
    texts whose bytes a tokenizer doesn't give back. Each row of ``docs`` is a document of its own, whether or
    not its doc_id is repeated or null.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "alignment")
    aligned = align_batches(docs, bytes_json, pieces_model, together).withColumn("batch", F.monotonically_increasing_id())
    aligned.write.parquet(f"{folder}/batches")
    stored = spark.read.parquet(f"{folder}/batches")
    batches = stored.count()
    runs = stored.select("batch", F.inline("runs"))
    count_pairs(runs, batches, fan_in).write.parquet(f"{folder}/counts")
    replies = send_back(runs, spark.read.parquet(f"{folder}/counts"), batches, fan_in)
    told = replies.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("radix", "counts"))).alias("told"))

    def add_up(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for documents, links, told in zip(frame["documents"], frame["links"], frame["told"]):
                replies = [] if told is None else [zstandard.decompress(reply["counts"]) for reply in told]
                counts = np.frombuffer(b"".join(replies), "<u8").astype(np.int64)
                places, times = np.frombuffer(zstandard.decompress(links), "<u4").reshape(2, -1)
                out = pd.DataFrame({f.name: [document[f.name] for document in documents] for f in _DOCUMENT})
                ends = np.append(0, np.cumsum(out.pop("n_pairs").to_numpy()))
                for name, each in (("n_best", counts[places] & 1), ("count_sum", counts[places] >> 1)):
                    out[name] = np.diff(np.append(0, np.cumsum(each * times))[ends])
                yield out.astype({"doc_id": "Int64"})

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return stored.drop("runs").join(told, "batch", "left").mapInPandas(add_up, f"doc_id long, {numbers}, groups_sha256 string")
