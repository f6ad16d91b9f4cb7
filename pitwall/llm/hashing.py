"""Vectorised hashes of parts of a byte string.

A prefix array of a polynomial hash modulo 2^64 is built once per text; after that the hash of any
part takes constant time. Each byte first goes through a random table, and results are mixed, so that
short parts differ in all bits.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next text."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefixes(values: np.ndarray) -> np.ndarray:
    """Prefix array over bytes, or over 64-bit hashes of longer symbols."""
    symbols = _BYTES[values] if values.dtype == np.uint8 else values
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(symbols * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each part [start, end) of the sequence behind ``prefix``."""
    return mix((prefix[end] - prefix[start]) * _power(_INVERSE, len(prefix))[start])


#: Bytes between words: space and the characters from tab to carriage return.
_GAPS = np.zeros(256, bool)
_GAPS[[32, *range(9, 14)]] = True
#: Every byte, with A-Z as a-z.
LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], np.uint8)


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes without white space."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_GAPS[text]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word."""
    start, end = word_spans(text)
    return start, end, span_hashes(prefixes(text), start, end)
