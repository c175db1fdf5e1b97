"""Vectorised word hashes of Arrow text columns.

Operators that look at every word of every text work on 64-bit hashes of the
words. The hashes of a whole block of texts come from a few numpy passes over
the UTF-8 bytes: a running sum of per-byte random values, each weighted by a
power of an odd constant, gives the hash of any word as a difference of two sums.
Equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer single text is still handled whole. Every worker keeps tables of 32 times
# this size, so it adds up where several share an executor's memory.
BLOCK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# Breaks words at everything but letters, digits and non-ASCII characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# The random value of a byte after lower-casing A-Z.
_LOWERED_VALUES = BYTE_VALUES[LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_ODD, -1, 1 << 64)
    up, down = np.full(size, _ODD, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the odd constant and of its inverse, at least ``size`` of them."""
    return _powers(max(BLOCK_BYTES * 2, 1 << (size - 1).bit_length()))


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``hashes``, ``starts``, ``ends`` (byte offsets in the block) have one entry per
    word; the words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    ``sums`` gives the hash of any span of bytes, see :func:`span_hashes`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of rows: the rows, their byte offsets and the UTF-8 bytes. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < n:
        end = int(np.searchsorted(bounds, bounds[begin] + block_bytes, side="right")) - 1
        end = min(max(end, begin + 1), n)
        yield slice(begin, end), bounds[begin:end + 1] - bounds[begin], raw[bounds[begin]:bounds[end]]
        begin = end


def split_words(bounds: np.ndarray, data: np.ndarray, breaks: np.ndarray = SPACE) -> Words:
    """Hash the words of a block: its runs of bytes that ``breaks`` doesn't mark."""
    size = len(data)
    if size == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64), np.zeros(1, np.uint64))
    filled = ~breaks[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    before = np.empty(size, dtype=bool)
    before[0], before[1:] = True, ~filled[:-1]
    after = np.empty(size, dtype=bool)
    after[-1], after[:-1] = True, ~filled[1:]
    starts = np.flatnonzero(filled & (before | edge[:-1]))
    ends = np.flatnonzero(filled & (after | edge[1:])) + 1
    sums = prefix_sums(data)
    hashes = span_hashes(sums, starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), sums)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span of the lower-cased bytes."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    weighted = _LOWERED_VALUES[data]
    weighted *= powers(len(data) + 1)[0][:len(data)]
    np.cumsum(weighted, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def window_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash, for every position, the words at the given offsets from it; one entry per whole window."""
    count = len(hashes) - max(offsets)
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in offsets:
        factor = np.uint64((_ODD * (2 * offset + 3) ** 5 | 1) & _MASK)
        total += hashes[offset:offset + count] * factor
    return mix(total)


def text_words(column: pa.Array, breaks: np.ndarray = SPACE) -> Iterator[tuple[slice, Words]]:
    """Hash all words of a text column, block by block."""
    for rows, bounds, data in text_blocks(column):
        yield rows, split_words(bounds, data, breaks)
