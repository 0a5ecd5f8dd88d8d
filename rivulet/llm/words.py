"""Hashes of words and word sequences, computed with numpy over a text's bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Every function takes whole texts; a null text
counts as an empty one.
"""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20250602)).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended when a longer input comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > _PIECE + 1:
            return _powers(_BASE, n), _powers(_INVERSE, n)
        if n > len(self.up):
            size = min(_PIECE + 1, max(n, 2 * len(self.up)))
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range, from one running sum."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def _pieces(raw: bytes):
    """Cuts of at most ``_PIECE`` bytes between words; a longer word stays whole."""
    start = 0
    while len(raw) - start > _PIECE:
        cut = max(raw.rfind(b" ", start, start + _PIECE), raw.rfind(b"\n", start, start + _PIECE))
        if cut <= start:
            found = [x for x in (raw.find(b" ", start + _PIECE), raw.find(b"\n", start + _PIECE)) if x >= 0]
            cut = min(found, default=len(raw))
        yield raw[start:cut]
        start = cut
    yield raw[start:]


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word in order; ``fold_case`` lower-cases A-Z first."""
    raw = (text or "").encode()
    if fold_case:
        raw = raw.lower()
    found = []
    for piece in _pieces(raw):
        data = np.frombuffer(piece, np.uint8)
        outside = np.ones(len(data) + 2, bool)
        np.take(_SPACES, data, out=outside[1:-1])
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        found.append(_range_hashes(_BYTE_VALUES[data], edges[::2], edges[1::2]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of ``raw``, as :func:`word_hashes` cuts and hashes them."""
    data = np.frombuffer(raw, np.uint8)
    outside = np.ones(len(data) + 2, bool)
    np.take(_SPACES, data, out=outside[1:-1])
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return edges[::2], edges[1::2], _range_hashes(_BYTE_VALUES[data], edges[::2], edges[1::2])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; empty where there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return _range_hashes(words, starts, starts + length)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles, A-Z lower-cased.

    A text with fewer words gives one hash of its whole sequence, a text without
    words none.
    """
    words = word_hashes(text, fold_case=True)
    if len(words) == 0:
        return words
    return distinct(sequence_hashes(words, min(size, len(words))))
