"""Arrow text columns as numpy arrays: UTF-8 bytes, words, and hashes of words and shingles.

All functions work on a block of rows at once. A block is a run of rows of half a megabyte, so
the arrays made from it, some 40 times as large, stay small however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(bounds) - 1`` of a batch; ``bounds`` index into ``data``."""

    first: int
    bounds: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows; a null counts as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, bounds[first : last + 1] - bounds[first], raw[bounds[first] : bounds[last]])
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, kept for the next block."""
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = _powers(base, max(n, BLOCK_BYTES + 1))
    return _POWERS[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


#: A fixed random 64-bit value for each byte; ``FOLDED`` gives A-Z those of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = BYTE_VALUES.copy()
FOLDED[ord("A") : ord("Z") + 1] = FOLDED[ord("a") : ord("z") + 1]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span of the block."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-free 64-bit hashes of the byte spans ``[start, end)``."""
    inverse = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words(NamedTuple):
    """Hashes of a block's words in order; row i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


SPACED = word_table(SPACE_BYTES)
#: Words of ASCII letters and digits and of all bytes beyond ASCII: punctuation separates.
PLAIN = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def words(block: Block, table: np.ndarray = SPACED) -> Words:
    """The words of each row, A-Z folded to a-z; ``table`` tells which bytes belong to words."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = table[block.data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = block.bounds[inside[block.bounds] & inside[block.bounds + 1]]
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = span_hashes(prefix_hashes(block.data, FOLDED), starts, ends)
    return Words(hashes, np.searchsorted(starts, block.bounds), starts, ends)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word shingle and each row's bounds in them.

    A row with fewer words has its whole word sequence as one shingle; without words it has none.
    """
    hashes, bounds = found.hashes, found.bounds
    n_words = np.diff(bounds)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    out_bounds = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(out_bounds[-1])
    size = np.repeat(np.minimum(n_words, width), counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        more = k < size
        if more.all():
            out = out * np.uint64(_BASE) + hashes[first + k]
        else:
            out[more] = out[more] * np.uint64(_BASE) + hashes[first[more] + k]
    return mix(out + size.astype(np.uint64)), out_bounds
