"""Vectorised hashing of words and shingles over Arrow text columns.

Everything here works on the UTF-8 bytes of many texts at once: numpy finds the
word boundaries and hashes every word with one running sum, so no Python loop
runs per word. A word is a run of bytes other than the six ASCII white-space
characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(1))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


class Block(NamedTuple):
    """Consecutive rows of a text column: their bytes, and each row's bounds in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``block_bytes``; a null is an empty text.

    A text is never cut, so a longer one makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """The words of a block: hashes, byte bounds, and each row's bounds in these arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(block: Block, separators: np.ndarray = SPACE) -> Words:
    """Find and hash the words of a block."""
    data, bounds = block.data, block.offsets
    size = len(data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    inside = ~separators[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, size)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds, side="left"))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of each row, and each row's bounds in the result.

    A row with fewer words gives its whole sequence as one shingle, and a row
    without words gives none.
    """
    counts = np.diff(found.offsets)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(bounds[-1], dtype=np.uint64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = found.offsets[:-1][row] + np.arange(len(out)) - bounds[:-1][row]
    length = np.minimum(counts, width)[row]
    for i in range(width):
        has = length > i
        if has.all():
            out = out * np.uint64(_BASE) + found.hashes[first + i]
        else:
            out[has] = out[has] * np.uint64(_BASE) + found.hashes[first[has] + i]
    return mix(out + length.astype(np.uint64)), bounds


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
