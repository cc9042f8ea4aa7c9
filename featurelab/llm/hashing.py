"""Hashes of words and characters for whole arrays at once."""

from __future__ import annotations

import numpy as np

MIX1, MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)  # constants of the SplitMix64 finaliser
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo ``2**64`` for ``i`` up to ``n``."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``symbols[start:end]``, the same wherever it stands."""
    up, down = powers(len(symbols))
    terms = np.add(symbols, np.uint64(1), dtype=np.uint64)
    terms *= up[: len(symbols)]
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for short arrays much faster than ``np.unique``."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]
