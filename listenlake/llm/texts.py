"""Vectorised word and byte access to Arrow text columns, shared by the operators that hash text.

A word is a maximal run of characters other than space and the ASCII control
whitespace (tab to carriage return).  Texts are read as UTF-8 bytes straight
from the Arrow buffers, in blocks of about a megabyte, so memory stays bounded
however many rows a batch holds; a longer single text is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words, and of words that are runs of letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


class Block(NamedTuple):
    """Consecutive texts of one Arrow column: rows first..last, their bytes and each text's bounds."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte start and end, 64-bit hash, and the word range of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``size`` bytes; nulls read as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    else:
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of a block and the factors that make substring hashes position-free."""
    up, down = _powers(max(BLOCK_BYTES, 1 << int(len(data)).bit_length()) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def substring_hashes(sums: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges start..end; equal strings have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * down[start])


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte start and end of every word; a word never runs across two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(block: Block, lower: bool = True, inside: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of a block, with A-Z lower-cased first unless told otherwise."""
    data = _LOWER[block.data] if lower else block.data
    start, end = find_words(data, block.bounds, inside)
    sums, down = prefix_hashes(data)
    return Words(start, end, substring_hashes(sums, down, start, end), np.searchsorted(start, block.bounds))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words; a shorter text is one run of all its words."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    count = len(hashes) - n + 1
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = (out + hashes[k : k + count]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out)


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as an Arrow column of 64-bit integers, the type Spark has."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
