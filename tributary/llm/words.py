"""Words of a text as arrays of 64-bit hashes, for numpy steps inside tasks."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text needed."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(_INVERSE, 1 << 12)

    @classmethod
    def reach(cls, length: int) -> None:
        if length >= len(cls.up):
            cls.up, cls.down = _powers(_BASE, 2 * length), _powers(_INVERSE, 2 * length)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in an array of bytes."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word: equal words have equal hashes wherever they stand."""
    data = np.frombuffer(text or b"", np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    _Powers.reach(len(data))
    parts = _BYTE_CODES[data] * _Powers.up[:len(data)]
    parts[_SPACE[data]] = 0
    return mix(np.add.reduceat(parts, starts) * _Powers.down[starts])


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word range: equal ranges have equal hashes."""
    _Powers.reach(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _Powers.up[:len(words)])])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_TERMS).split()
