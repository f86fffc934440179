"""Recurrent language model over word ids, in numpy.

A gated recurrent unit reads one id after another. The next word's probability is factored: first
its class, then the word within the class. Words of the last classes are not told apart here; the
caller supplies their share within the class.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

HIDDEN = 24
CLASS_WORDS = 32
_WINDOW = 32
#: Texts are read in this many lanes side by side.
_LANES = 128


class Model(NamedTuple):
    read: np.ndarray  # (ids, 3 * hidden): what each id adds to the gates
    keep: np.ndarray  # (hidden, 3 * hidden): what the state adds
    classes: np.ndarray  # (hidden + 1, classes)
    words: np.ndarray  # (classes of words, hidden + 1, CLASS_WORDS)


def new_model(word_classes: int, other_classes: int, seed: int = 0, mass: np.ndarray | None = None) -> Model:
    """A model for ``word_classes * CLASS_WORDS`` words and further classes, one id each.

    With ``mass``, the weight of each id, it starts out with the ids' shares, whatever came before.
    """
    dice = np.random.default_rng(seed)
    draw = lambda *shape: dice.normal(0, 0.1, shape).astype(np.float32)
    ids = word_classes * CLASS_WORDS + other_classes
    model = Model(
        draw(ids, 3 * HIDDEN),
        (draw(HIDDEN, 3 * HIDDEN) * 2).astype(np.float32),
        draw(HIDDEN + 1, word_classes + other_classes),
        draw(word_classes, HIDDEN + 1, CLASS_WORDS),
    )
    if mass is not None:
        words = mass[: word_classes * CLASS_WORDS].reshape(word_classes, CLASS_WORDS)
        model.classes[:] = 0
        model.words[:] = 0
        model.classes[-1] = np.log(np.append(words.sum(1), mass[words.size :]))
        model.words[:, -1] = np.log(words)
    return model


def _class_of(model: Model, ids: np.ndarray) -> np.ndarray:
    n = len(model.words)
    return np.where(ids < n * CLASS_WORDS, ids // CLASS_WORDS, ids - n * CLASS_WORDS + n)


def _run(model: Model, ids: np.ndarray, state: np.ndarray, steps: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States before each target, (time, hidden, lanes), and the last state; ids are (time, lanes)."""
    states = np.empty((len(ids), HIDDEN, ids.shape[1]), np.float32)
    read = np.ascontiguousarray(model.read[ids].transpose(0, 2, 1))
    goes_on = (ids > 0).astype(np.float32)  # id 0 ended the text before
    keep = np.ascontiguousarray(model.keep.T)
    for t, gates in enumerate(read):
        state = state * goes_on[t]
        held = keep @ state
        both = gates[: 2 * HIDDEN]
        both += held[: 2 * HIDDEN]
        both *= 0.5
        np.tanh(both, out=both)
        both += 1
        both *= 0.5
        reset, update = both[:HIDDEN], both[HIDDEN:]
        new = gates[2 * HIDDEN :]
        new += reset * held[2 * HIDDEN :]
        np.tanh(new, out=new)
        if steps is not None:
            steps.append((state, held[2 * HIDDEN :]))
        state = np.subtract(state, new, out=states[t])
        state *= update
        state += new
    if steps is not None:
        steps.append(read)
    return states, state


def _log_shares(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of row ``at`` in each column; turns ``logits`` into the probabilities."""
    logits -= logits.max(0)
    found = logits[at, np.arange(len(at))]
    np.exp(logits, out=logits)
    total = logits.sum(0)
    logits /= total
    return found - np.log(total)


def _targets(model: Model, states: np.ndarray, ids: np.ndarray, filled: np.ndarray, slopes: Model | None = None):
    """Natural log probability of each filled target, else 0; with ``slopes``, also the loss's slope by state.

    Targets are taken in the order of their classes, so those of a class lie side by side.
    """
    times, lanes = ids.shape
    places = np.flatnonzero(filled)
    classes = _class_of(model, ids.ravel()[places]).astype(np.int16)
    order = np.argsort(classes, kind="stable")
    places, classes = places[order], classes[order]
    inputs = np.ones((HIDDEN + 1, len(places)), np.float32)
    inputs[:-1] = states.transpose(1, 0, 2).reshape(HIDDEN, -1)[:, places]

    shares = model.classes.T @ inputs
    found = _log_shares(shares, classes)
    ends = np.searchsorted(classes, np.arange(len(model.words) + 1)).tolist()
    told = ends[-1]  # targets before this one are told apart within their class
    words = np.empty((CLASS_WORDS, told), shares.dtype)
    parts = [(c, slice(*ends[c : c + 2])) for c in range(len(model.words)) if ends[c] < ends[c + 1]]
    for c, part in parts:
        words[:, part] = model.words[c].T @ inputs[:, part]
    within = ids.ravel()[places[:told]] % CLASS_WORDS
    found[:told] += _log_shares(words, within)
    logs = np.zeros(times * lanes, found.dtype)
    logs[places] = found
    if slopes is None:
        return logs.reshape(times, lanes), None

    shares[classes, np.arange(len(classes))] -= 1
    words[within, np.arange(told)] -= 1
    slopes.classes[:] += (shares @ inputs.T).T
    back = model.classes[:-1] @ shares
    for c, part in parts:
        slopes.words[c] += inputs[:, part] @ words[:, part].T
        back[:, part] += model.words[c, :-1] @ words[:, part]
    outer = np.zeros((times * lanes, HIDDEN), back.dtype)
    outer[places] = back.T
    return logs.reshape(times, lanes), np.ascontiguousarray(outer.reshape(times, lanes, HIDDEN).transpose(0, 2, 1))


def _streams(texts: Sequence[np.ndarray]) -> list[list[int]]:
    """Deal the texts to lanes of nearly equal length, the longest first, each to the shortest lane."""
    lanes = [(0, lane) for lane in range(min(_LANES, len(texts)))]
    dealt: list[list[int]] = [[] for _ in lanes]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = lanes[0]
        dealt[lane].append(i)
        heapq.heapreplace(lanes, (length + len(texts[i]), lane))
    return sorted(dealt, key=lambda stream: -sum(len(texts[i]) for i in stream))


def _windows(texts: Sequence[np.ndarray], streams: list[list[int]]):
    """Windows over all lanes: (inputs, targets, whether they are filled), longest lane first.

    Every text ends with id 0, after which the next one of the lane begins with a fresh state.
    """
    lengths = np.array([sum(len(texts[i]) for i in stream) for stream in streams])
    grid = np.zeros((lengths.max(initial=0) + 1, len(streams)), np.int32)
    for lane, stream in enumerate(streams):
        grid[1 : lengths[lane] + 1, lane] = np.concatenate([texts[i] for i in stream])
    for start in range(0, len(grid) - 1, _WINDOW):
        lanes = int((lengths > start).sum())
        part = grid[start : start + _WINDOW + 1, :lanes]
        yield part[:-1], part[1:], np.arange(start, start + len(part) - 1)[:, None] < lengths[:lanes]


def log_likelihoods(model: Model, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole text, given as ids of which only the last is 0.

    Texts are read in windows; the state is carried from window to window.
    """
    streams = _streams(texts)
    state, found = np.zeros((HIDDEN, len(streams)), np.float32), []
    for inputs, targets, filled in _windows(texts, streams):
        states, state = _run(model, inputs, state[:, : inputs.shape[1]])
        grid = np.zeros((len(inputs), len(streams)))
        grid[:, : inputs.shape[1]] = _targets(model, states, targets, filled)[0]
        found.append(grid)
    total = np.zeros(len(texts))
    for lane, stream in enumerate(streams):
        logs = np.concatenate([grid[:, lane] for grid in found])
        total[stream] = np.add.reduceat(logs, np.cumsum([0, *(len(texts[i]) for i in stream[:-1])]))
    return total


class Trainer:
    """Fits a model by truncated backpropagation: slopes reach back to the start of a window."""

    def __init__(self, model: Model, rate: float = 0.01):
        self.model = Model(*[w.copy() for w in model])
        self.rate, self.count = rate, 0
        self.mean, self.spread = ([np.zeros_like(w) for w in model] for _ in range(2))

    def read(self, texts: Sequence[np.ndarray]) -> None:
        streams = _streams(texts)
        state = np.zeros((HIDDEN, len(streams)), np.float32)
        for inputs, targets, filled in _windows(texts, streams):
            state = self._step(inputs, targets, filled, state[:, : inputs.shape[1]])

    def _step(self, inputs: np.ndarray, targets: np.ndarray, filled: np.ndarray, state: np.ndarray) -> np.ndarray:
        model, steps = self.model, []
        slopes = Model(*[np.zeros_like(w) for w in model])
        states, last = _run(model, inputs, state, steps)
        _, outer = _targets(model, states, targets, filled, slopes)
        gates = steps.pop()
        reset, update, new = (gates[:, i * HIDDEN : (i + 1) * HIDDEN] for i in range(3))
        before, held = (np.stack(parts) for parts in zip(*steps))
        # How the three gates answer to a change of the state, all steps at once.
        by_update = (before - new) * update * (1 - update)
        by_new = (1 - update) * (1 - new * new)
        by_reset = by_new * held * reset * (1 - reset)
        goes_on = (inputs > 0).astype(np.float32)
        back = np.zeros_like(state)
        inner, keep = np.empty_like(gates), np.zeros_like(model.keep.T)
        for t in reversed(range(len(inputs))):
            back = back + outer[t]
            np.multiply(back, by_reset[t], out=inner[t, :HIDDEN])
            np.multiply(back, by_update[t], out=inner[t, HIDDEN : 2 * HIDDEN])
            np.multiply(back, by_new[t], out=gates[t, 2 * HIDDEN :])
            np.multiply(gates[t, 2 * HIDDEN :], reset[t], out=inner[t, 2 * HIDDEN :])
            keep += inner[t] @ before[t].T
            back *= update[t]
            back += model.keep @ inner[t]
            back *= goes_on[t]
        slopes.keep[:] = keep.T
        gates[:, : 2 * HIDDEN] = inner[:, : 2 * HIDDEN]
        order = np.argsort(inputs, axis=None, kind="stable")
        ids = inputs.ravel()[order]
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        slopes.read[ids[first]] = np.add.reduceat(gates.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order], first)
        self._move(slopes, filled.sum())
        return last

    def _move(self, slopes: Model, tokens: int) -> None:
        self.count += 1
        scale = float(self.rate * (1 - 0.99**self.count) ** 0.5 / (1 - 0.9**self.count))
        for weights, slope, m, v in zip(self.model, slopes, self.mean, self.spread):
            slope /= tokens
            m *= 0.9
            m += 0.1 * slope
            v *= 0.99
            slope *= slope
            slope *= 0.01
            v += slope
            root = np.sqrt(v)
            root += 1e-6
            np.divide(m, root, out=root)
            root *= scale
            weights -= root
