"""Fast hashes of the words of a text."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20171001)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_GAP = np.zeros(256, dtype=np.int8)
_GAP[[9, 10, 11, 12, 13, 32]] = 1
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"]


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, A-Z as a-z, from one running sum over the text."""
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_GAP[data], prepend=np.int8(1), append=np.int8(1)))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:len(data)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])
