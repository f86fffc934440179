"""Quality classifier for texts: a small convolutional network over bytes.

Every byte is embedded, learned filters run over overlapping chunks of 16 bytes that cover the
whole text, the strongest answer of each filter is kept (max-pooling), and a logistic unit combines
these answers into one probability. Texts are read in blocks, so their length is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import filled

_STEP = 4  # bytes from one chunk to the next
_STEPS = 4  # steps in a chunk
_EMBEDDED = 6
_FILTERS = 24
_BLOCK = 1 << 18
#: Most labelled documents that a network is fitted to.
SAMPLE_ROWS = 4000


class Network(NamedTuple):
    bytes: np.ndarray  # embedding of each byte value
    filters: np.ndarray  # (steps, step * embedded, filters)
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _padded(text: bytes) -> np.ndarray:
    """The text between line ends, filled up to whole steps and at least one chunk."""
    size = max(-(-(len(text) + 2) // _STEP), _STEPS) * _STEP
    return np.frombuffer((b"\n" + text).ljust(size, b"\n"), np.uint8)


def _answers(net: Network, codes: np.ndarray) -> np.ndarray:
    """Answer of every filter (columns) to every chunk (rows)."""
    steps = net.bytes[codes].reshape(-1, _STEP * _EMBEDDED)
    n = len(steps) - _STEPS + 1
    found = steps[:n] @ net.filters[0]
    for i in range(1, _STEPS):
        found += steps[i : i + n] @ net.filters[i]
    return found


def _pooled(net: Network, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strongest answer of each filter, the chunk that gave it, and the text's codes."""
    codes = _padded(text)
    best, where = np.full(_FILTERS, -np.inf, np.float32), np.zeros(_FILTERS, np.int64)
    for start in range(0, len(codes) - (_STEPS - 1) * _STEP, _BLOCK):
        found = _answers(net, codes[start : start + _BLOCK + (_STEPS - 1) * _STEP])
        at = found.argmax(0)
        top = found[at, np.arange(_FILTERS)]
        where = np.where(top > best, at + start // _STEP, where)
        best = np.maximum(top, best)
    return best, where, codes


def probability(net: Network, text: bytes) -> float:
    best, _, _ = _pooled(net, text)
    logit = float(np.tanh(best + net.shift) @ net.out + net.bias[0])
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(texts: list[bytes], labels: list[int], reads: int = 20_000, seed: int = 0) -> Network:
    """Fit a network by stochastic gradient descent with Adam on texts labelled 0 or 1.

    Passes over the texts repeat until about ``reads`` texts have been read. Only the chunks that
    won the pooling receive a gradient. Without texts, the network gives every text one half.
    """
    dice = np.random.default_rng(seed)
    wide = _STEP * _EMBEDDED
    net = Network(
        dice.normal(0, 1, (256, _EMBEDDED)).astype(np.float32),
        dice.normal(0, 0.5 / np.sqrt(_STEPS * wide), (_STEPS, wide, _FILTERS)).astype(np.float32),
        np.full(_FILTERS, -0.5, np.float32),
        (dice.normal(0, 0.3, _FILTERS) * bool(texts)).astype(np.float32),
        np.zeros(1, np.float32),
    )
    mean, spread = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    batch, count, passes = 16, 0, -(-reads // max(len(texts), 1))
    for turn in range(passes):
        order = dice.permutation(len(texts))
        for start in range(0, len(order), batch):
            slopes = [np.zeros_like(w) for w in net]
            for i in order[start : start + batch]:
                best, where, codes = _pooled(net, texts[i])
                hidden = np.tanh(best + net.shift)
                error = 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.bias[0], -30, 30))) - labels[i]
                back = error * net.out * (1 - hidden**2)
                slopes[4] += error
                slopes[3] += error * hidden
                slopes[2] += back
                chunks = codes[where[:, None] * _STEP + np.arange(_STEP * _STEPS)]
                inputs = net.bytes[chunks].reshape(_FILTERS, _STEPS, wide)
                slopes[1] += (inputs * back[:, None, None]).transpose(1, 2, 0)
                to_bytes = (net.filters.transpose(2, 0, 1) * back[:, None, None]).reshape(_FILTERS, _STEP * _STEPS, _EMBEDDED)
                np.add.at(slopes[0], chunks, to_bytes)
            count += 1
            rate = 0.01 * (1 - turn / passes) * np.sqrt(1 - 0.999**count) / (1 - 0.9**count)
            for weights, slope, m, v in zip(net, slopes, mean, spread):
                slope /= batch
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weights -= rate * m / (np.sqrt(v) + 1e-8)
    return net


def sample_labelled(docs: DataFrame, labels: DataFrame, seed: int = 0, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, text, label) of up to ``rows`` labelled documents, drawn by their ids.

    ``labels`` has doc_id and label; rows without either are ignored. The draw reads no texts, so only those of
    the sample are fetched, each whole. Of documents with the same doc_id, one is taken.
    """
    usable = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    # About twice the rows wanted pass the first test, so few reach the driver.
    share = min(1.0, 2 * rows / max(usable.count(), 1))
    drawn = usable.filter(draw < int(share * (1 << 40)) + 1).orderBy(draw, "doc_id").limit(rows).collect()
    few = F.broadcast(docs.sparkSession.createDataFrame(drawn, usable.schema))
    texts = docs.select("doc_id", filled(F.col("text")).alias("text")).join(few, "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))


def fit_on(sample: DataFrame, seed: int = 0) -> Network:
    """Fit on all rows (text, label) of a sample of bounded size, such as ``sample_labelled`` draws."""
    rows = sorted((row["text"].encode(), int(row["label"])) for row in sample.select("text", "label").collect())
    return fit([text for text, _ in rows], [label for _, label in rows], seed=seed)


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """Add ``score``, the probability of label 1, to documents with a ``text`` column.

    Whole texts are read. Null counts as empty; an empty text is scored like any other.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([probability(net, text.encode()) for text in texts], dtype="float64")

    return docs.withColumn("score", F.pandas_udf(score, "double")(filled(F.col("text"))))
