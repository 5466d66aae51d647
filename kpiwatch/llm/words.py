"""Hashes of words and word shingles, computed over whole texts at once with numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)

#: ASCII letters and digits, and every byte of a character beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _power_table(n: int) -> np.ndarray:
    """Rows of ``_STEP ** i`` and of its inverse, modulo 2**64, for i below ``n`` at least."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, 1 << n.bit_length()), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _STEP, _BACK
        _powers = np.cumprod(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each word of the lower-cased text, in order."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edge = np.diff(inside)
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[stop] - total[start]) * down[start])


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; of the whole text if it has fewer words."""
    n = min(n, len(words))
    if not n:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + words[k:len(words) - n + 1 + k]
    return mix(out)
