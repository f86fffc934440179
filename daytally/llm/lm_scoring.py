"""Likelihood of whole documents under a language model learned from a part of them.

Word counts come from all training documents. The most frequent words are told apart by a gated
recurrent network that reads a document from start to end. All other words form classes by their
last byte: the network predicts the class, and the counts give the word's share within it. The
network starts from a bounded sample and is then trained further on all training documents, in
every partition at once, before the partitions' weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm import gru
from daytally.llm.text import WHITE_SPACE_RUN, ascii_lower, filled
from daytally.session import new_workspace

#: Words that the network tells apart, the end of a text included.
NETWORK_WORDS = 1024
#: Classes of the other words.
OTHER_CLASSES = 48
#: Frequent words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 100_000
#: Bounds of the sample from which the network starts: texts, bytes of a text, passes over them.
START_TEXTS, START_TEXT_BYTES, START_PASSES = 1500, 50_000, 8
#: Texts are read side by side up to about this many characters.
_TOGETHER = 6_000_000
_END = "\n"


class Lexicon(NamedTuple):
    """The held words, their network ids and counts, and the mass of each class of other words."""

    words: list[bytes]
    ids: np.ndarray
    counts: np.ndarray
    class_of_byte: np.ndarray
    class_mass: np.ndarray
    train_tokens: int
    distinct: int

    def other_ids(self, last_bytes: np.ndarray) -> np.ndarray:
        return NETWORK_WORDS + self.class_of_byte[last_bytes]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, with the ends of texts counted as the word of a line feed."""
    found = docs.select(F.explode(F.split(ascii_lower(filled(F.col("text"))), WHITE_SPACE_RUN)).alias("word")).filter("word != ''")
    ends = docs.agg(F.count("*").alias("n")).filter("n > 0").select(F.lit(_END).alias("word"), "n")
    return found.groupBy("word").agg(F.count("*").alias("n")).union(ends)


def _least_count(counts: DataFrame) -> int:
    """A count that at most ``HELD_WORDS`` words reach; steps between counts are about a twentieth."""
    step = F.floor(F.log2("n") * 16).alias("step")
    left = HELD_WORDS
    for row in sorted(counts.groupBy(step).agg(F.count("*").alias("words"), F.max("n").alias("most")).collect(), reverse=True):
        left -= row["words"]
        if left < 0:
            return row["most"] + 1
    return 1


def read_lexicon(counts: DataFrame) -> Lexicon:
    top = counts.filter(F.col("n") >= _least_count(counts)).orderBy(F.desc("n"), "word").toArrow()
    known, numbers = [word.encode() for word in top["word"].to_pylist()], top["n"].to_numpy().astype(np.int64)
    last = F.conv(F.hex(F.substring(F.col("word").cast("binary"), -1, 1)), 16, 10).cast("int")
    by_byte = counts.groupBy(last.alias("byte")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()
    tokens, distinct = np.zeros(256), np.zeros(256)
    for row in by_byte:
        tokens[row["byte"]], distinct[row["byte"]] = row["tokens"], row["words"]
    total, types = int(tokens.sum()), int(distinct.sum())

    end = _END.encode()
    network = [end] + [word for word in known if word != end][: NETWORK_WORDS - 1]
    place = {word: i for i, word in enumerate(network)}
    for word, n in zip(known, numbers):
        if word in place:
            tokens[word[-1]] -= n
            distinct[word[-1]] -= 1
    classes = np.full(256, OTHER_CLASSES - 1)
    classes[np.argsort(-tokens, kind="stable")[: OTHER_CLASSES - 1]] = np.arange(OTHER_CLASSES - 1)
    # Each class also has room for one word never seen, as the plain counts have.
    mass = np.bincount(classes, tokens + 0.5 * distinct, OTHER_CLASSES) + 0.5
    ids = np.array([place.get(word, NETWORK_WORDS + classes[word[-1]]) for word in known], np.int64)
    return Lexicon(known, ids, numbers, classes, mass, total, types)


class _Reader:
    """Turns texts into network ids."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.place = {word: i for i, word in enumerate(lexicon.words)}

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Network ids with the end, places of the held words (-1: not held), and the words not held."""
        tokens = text.encode().lower().split()
        places = np.fromiter(map(self.place.get, tokens, repeat(-1)), np.int64, len(tokens))
        ids = np.zeros(len(tokens) + 1, np.int64)
        ids[:-1] = self.lexicon.ids[places] if self.place else 0
        missing = np.flatnonzero(places < 0)
        others = [tokens[i] for i in missing]
        ids[missing] = self.lexicon.other_ids(np.array([word[-1] for word in others], np.int64))
        return ids, places, others


def _network_mass(lexicon: Lexicon) -> np.ndarray:
    """Weight of each network id by the counts."""
    words = np.full(NETWORK_WORDS, 0.5)
    known = lexicon.ids < NETWORK_WORDS
    words[lexicon.ids[known]] += lexicon.counts[known]
    return np.append(words, lexicon.class_mass)


def _start(docs: DataFrame, lexicon: Lexicon) -> gru.Model:
    """A network trained on a sample of bounded size, drawn by hash.

    It starts from the plain counts. An eighth of the sample is held back, and training ends when that part
    gets no likelier.
    """
    draw = F.xxhash64("doc_id", "text")
    # About twice the texts wanted pass the first test, so partitions send few to the driver.
    share = min(1.0, 2 * START_TEXTS / max(docs.count(), 1))
    drawn = docs.filter(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    text = filled(F.col("text")).alias("text")
    small = drawn.select(text, draw.alias("draw")).filter(F.octet_length("text") <= START_TEXT_BYTES)
    sample = small.orderBy("draw").limit(START_TEXTS).collect()
    reader = _Reader(lexicon)
    texts = [reader.read(row["text"])[0] for row in sample]
    held_back, texts = texts[::8], [text for i, text in enumerate(texts) if i % 8]
    best = gru.new_model(NETWORK_WORDS // gru.CLASS_WORDS, OTHER_CLASSES, mass=_network_mass(lexicon))
    trainer, reached = gru.Trainer(best), gru.log_likelihoods(best, held_back).sum()
    for _ in range(START_PASSES if texts else 0):
        for i in range(0, len(texts), 128):
            trainer.read(texts[i : i + 128])
        now = gru.log_likelihoods(trainer.model, held_back).sum()
        if now <= reached:
            break
        best, reached = gru.Model(*[weights.copy() for weights in trainer.model]), now
    return best


def _trained_everywhere(docs: DataFrame, lexicon: Lexicon, start: gru.Model) -> gru.Model:
    """Train the network on with all texts of each partition and average the weights by tokens read."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, trainer, tokens, held, size = _Reader(lexicon), gru.Trainer(start, rate=0.002), 0, [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(reader.read(text)[0])
                tokens += len(held[-1])
                size += len(text)
                if size > _TOGETHER:
                    trainer.read(held)
                    held, size = [], 0
        if held:
            trainer.read(held)
        if tokens:
            yield pd.DataFrame({"tokens": [tokens], "weights": [np.concatenate([w.ravel() for w in trainer.model])]})

    texts = docs.select(filled(F.col("text")).alias("text"))
    models = texts.mapInPandas(train, "tokens long, weights array<float>")
    mean = models.select("tokens", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(
        (F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum("tokens")).alias("weight")
    )
    found = mean.toArrow()
    if not found.num_rows:
        return start
    flat = np.empty(found.num_rows, np.float32)
    flat[found["at"].to_numpy()] = found["weight"].to_numpy()
    ends = np.cumsum([w.size for w in start])
    return gru.Model(*[part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), start)])


def _read_all(docs: DataFrame, lexicon: Lexicon, model: gru.Model) -> DataFrame:
    """Each text's score so far; what the counts of ``others`` add is still missing."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(lexicon)
        logs = np.log10(np.append(lexicon.counts, 0) + 0.5)
        masses = np.log10(lexicon.class_mass)

        def scored(rows: list[tuple]) -> pd.DataFrame:
            out, texts = [], []
            for row, text in rows:
                ids, places, others = reader.read(text)
                held, classes = places[places >= 0], ids[ids >= NETWORK_WORDS] - NETWORK_WORDS
                shares = logs[held[lexicon.ids[held] >= NETWORK_WORDS]].sum() if len(held) else 0.0
                texts.append(ids)
                out.append((*row, len(ids), len(held), logs[held].sum(), shares - masses[classes].sum(), [w.decode() for w in others]))
            frame = pd.DataFrame(out, columns=["doc_id", "held_out", "n_tokens", "n_held", "logs", "score", "others"])
            frame["score"] += gru.log_likelihoods(model, texts) / math.log(10)
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            rows, size = [], 0
            for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                rows.append(((doc_id, held_out), text))
                size += len(text)
                if size > _TOGETHER:
                    yield scored(rows)
                    rows, size = [], 0
            if rows:
                yield scored(rows)

    schema = "doc_id long, held_out boolean, n_tokens long, n_held long, logs double, score double, others array<string>"
    return docs.select("doc_id", "held_out", filled(F.col("text")).alias("text")).mapInPandas(read, schema)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log probability (base 10) of each whole document (doc_id, text).

    The model learns only from rows where ``held_out`` is false. Words are compared with A-Z
    lower-cased; each text ends with one more token. Null text is empty and has that token alone.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (under smoothed word counts alone) and score (under the recurrent model). Without
    any training text, all words are unknown. Each row is scored by itself, whether or not its
    doc_id is repeated or null; a null ``held_out`` counts as true.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "likelihoods")
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = marked.filter("not held_out")
    count_words(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    lexicon = read_lexicon(counts)
    model = _trained_everywhere(training, lexicon, _start(training, lexicon))
    _read_all(marked, lexicon, model).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/read")
    read = spark.read.parquet(f"{folder}/read")

    others = read.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    added = others.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"), F.count("n").alias("more_known")
    )
    end = counts.filter(F.col("word") == _END).agg(F.sum("n")).first()[0] or 0
    whole = math.log10(lexicon.train_tokens + 0.5 * (lexicon.distinct + 1))
    more = F.coalesce("more_logs", F.lit(0.0))
    return read.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_held") + F.coalesce("more_known", F.lit(0)) + (1 if end else 0)).alias("n_known"),
        F.lit(lexicon.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more + math.log10(end + 0.5) - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
