"""Anchors: few positions of a text, chosen so that equal passages have them at equal places."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at each position. Of the positions in a window, the one with the least hash is its anchor.
GRAM = 32
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK_BITS = 20
_BLOCK = 1 << _BLOCK_BITS
_PLACES = np.uint64(_BLOCK - 1)


def _powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor squared, ... as 64-bit numbers."""
    factors = np.full(count, factor, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_FACTOR, _BLOCK + 1)
_DOWN = _powers(pow(_FACTOR, -1, 1 << 64), _BLOCK + 1)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, modulo 2**64, of up to 2**20 bytes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _UP[: len(codes)], out=sums[1:])
    return sums


def range_hashes(prefixes: np.ndarray, start: np.ndarray | slice, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the ranges from ``start`` on; equal ranges have equal hashes wherever they lie."""
    return (prefixes[start + length] - prefixes[start]) * _DOWN[start]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows of ``width`` bytes: position, first and last window start.

    Every window belongs to one anchor, and consecutive windows mostly share theirs.
    """
    found = [np.empty((3, 0), np.int64)]
    for block in range(0, len(codes) - width + 1, _BLOCK - width + 1):
        part = codes[block : block + _BLOCK]
        prefixes = prefix_hashes(part)
        n = len(part) - GRAM + 1
        hashes = (prefixes[GRAM:] - prefixes[:-GRAM]) * _DOWN[:n]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_FACTOR)
        # The place in the low bits breaks ties towards the left.
        places = (_least((hashes & ~_PLACES) | np.arange(n, dtype=np.uint64), width - GRAM + 1) & _PLACES).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        found.append(np.stack([places[first], first, last]) + block)
    at, first, last = np.concatenate(found, 1)
    return at, first, last
