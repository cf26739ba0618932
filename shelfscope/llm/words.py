"""Words and hashes of many texts at once, on Arrow's own byte buffers.

Tasks read texts as Arrow columns.  :func:`byte_chunks` hands them out as
slices of one UTF-8 byte array, half a megabyte at a time, so no text is
copied into Python strings and memory stays bounded however many rows a batch
has (a single text longer than a chunk forms a chunk of its own).
:class:`RangeHash` gives the 64-bit hash of any byte range from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
U64 = np.uint64

_BASE = 0x9E3779B97F4A7C15
# Modular inverse of the (odd) base, so a range hash does not depend on where it starts.
_INVERSE = pow(_BASE, -1, 1 << 64)

# White space that separates words: blank and the control characters tab to carriage return.
IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> U64(30))
    h = h * U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> U64(27))
    h = h * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
# The same values with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = {"up": np.ones(1, dtype=U64), "down": np.ones(1, dtype=U64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse; grown when a longer text comes."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=U64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


class RangeHash:
    """Hashes of byte ranges ``[start, end)`` of one byte array.

    Equal bytes give equal hashes wherever they stand; different bytes of any
    length agree with a chance of about 2**-64.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self._down = _power_table(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_chunks(column: pa.Array,
                size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` of at most ``size`` bytes or one row."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of some texts: byte ranges, and ``bounds[i]:bounds[i + 1]`` those of text i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of bytes other than white space; a word never crosses two texts."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = IS_WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    first[breaks] = inside[breaks]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[breaks - 1] = inside[breaks - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def without_marks(data: np.ndarray, words: Words, most: int = 3) -> Words:
    """The words without up to ``most`` closing ASCII marks each: ``word,`` reads as ``word``."""
    end = words.end.copy()
    for _ in range(most):
        mark = data[end - 1]
        closing = ((mark >= 33) & (mark <= 47) | (mark >= 58) & (mark <= 64)) & (end - words.start > 1)
        if not closing.any():
            break
        end[closing] -= 1
    return Words(words.start, end, words.bounds)


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one numpy array per row."""
    lengths = np.fromiter((len(r) for r in rows), np.int64, len(rows))
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
