"""NumPy views of Arrow text columns: many texts as one byte array, hashed by slices.

Working on the bytes of many texts at once costs a few nanoseconds a byte, where a
Python loop over words costs a hundred times as much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of the SplitMix64 generator)."""
    x = np.asarray(x, U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


def byte_table(kept: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(kept, np.uint8)] = True
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, U64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=U64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n or more powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(1 << max(20, int(n).bit_length()))


@dataclass
class TextBlock:
    """Some rows' UTF-8 texts end to end; text i lies at bounds[i]:bounds[i + 1]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value over each text."""
        return span_totals(per_byte, self.bounds[:-1], self.bounds[1:])

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each maximal run of bytes that ``in_word`` marks."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = in_word[self.data]
        edges = self.bounds
        opens = inside[1:] & ~inside[:-1]
        opens[edges] = inside[edges + 1]
        closes = inside[:-1] & ~inside[1:]
        closes[edges] = inside[edges]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        return starts, ends, self.row_of(starts)


def span_totals(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=sums[1:])
    return sums[ends] - sums[starts]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts, of about ``block_bytes`` or one longer text. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield TextBlock(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a sequence of 64-bit codes, from which any slice's hash follows."""
    sums = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * powers(len(codes) + 1)[0][: len(codes)], dtype=U64, out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each slice start:end; equal slices have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def window_hashes(items: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first item and hash of each run of ``size`` consecutive items of one row."""
    n = len(items) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    at = np.flatnonzero(rows[:n] == rows[size - 1 :])
    out = np.zeros(len(at), U64)
    for k in range(size):
        out = mix(out + items[at + k] + U64(k + 1))
    return at, out
