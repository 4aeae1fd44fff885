"""Helpers for texts in tasks: hashes of words and word windows, and batches cut by their text's size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators of words. Bytes above 127 belong to non-ASCII characters and count as letters.
SPACES = bytes([32, *range(9, 14)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Odd multipliers, one per lane, that make a window's hash depend on the order of its words.
LANES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class WordHasher:
    """Finds the words of a UTF-8 text and hashes each to 64 bits.

    A word's hash is a polynomial in its bytes, each replaced by a random number. Prefix sums over
    the text give every word's polynomial at once, shifted by its position, which is divided out.
    """

    BASE = 0xD6E8FEB86659FD93

    def __init__(self, separators: bytes = SPACES):
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False
        self.values = np.random.default_rng(11).integers(0, 1 << 64, size=256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 20)
            inverse = pow(self.BASE, -1, 1 << 64)
            self.powers, self.inverses = (
                np.cumprod(np.r_[np.uint64(1), np.full(size, base, dtype=np.uint64)]) for base in (self.BASE, inverse)
            )

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word; positions count bytes."""
        self._grow(len(text) + 1)
        octets = np.frombuffer(text, dtype=np.uint8)
        inside = np.zeros(len(text) + 2, dtype=np.int8)
        inside[1:-1] = self.in_word[octets]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self.values[octets] * self.powers[: len(text)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        return starts, ends, hashes ^ (hashes >> np.uint64(29))


def window_hashes(words: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes; empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= LANES[lane]
        total += words[k : k + n]
    total ^= total >> np.uint64(32)
    return total * LANES[1 - lane]


def text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, each of a row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for row, length in enumerate(lengths.tolist()):
        total += length
        if total >= size:
            yield batch.slice(start, row + 1 - start)
            start, total = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
