"""Vectorised word scanning over Arrow text columns.

Words are maximal runs of bytes other than space and the control characters 0x09-0x0D,
with A-Z lower-cased. A word is represented by a 64-bit hash of its bytes; a whole
batch is scanned with a few numpy passes, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_CODES = np.arange(256, dtype=np.uint8)
_CODES[0] = 255  # never part of UTF-8 text, so it can stand for the NUL character
_CODES[ord("A"):ord("Z") + 1] += 32
_CODES[list(SPACES)] = 0


class Words(NamedTuple):
    """Words of consecutive texts ``first .. first + len(bounds) - 2`` of a column.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``first + i``, in order.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    last_bytes: np.ndarray


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; nulls count as empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def text_blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``limit`` bytes; a longer text is a range of its own."""
    at, n = 0, len(bounds) - 1
    while at < n:
        to = int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def scan_words(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text of ``column``, block by block."""
    data, bounds = utf8_buffers(column)
    for at, to in text_blocks(bounds, limit):
        low, high = bounds[at], bounds[to]
        codes = _CODES[data[low:high]]
        in_word = codes != 0
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        edges = bounds[at:to] - low
        edges = edges[edges < high - low]
        begins[edges] = in_word[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            yield Words(at, np.zeros(to - at + 1, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8))
            continue
        spans = np.diff(starts, append=high - low)
        place = np.arange(starts[0], high - low, dtype=np.int64) - np.repeat(starts, spans)
        powers = np.cumprod(np.full(int(spans.max()), _BASE, np.uint64))
        values = powers[place]
        values *= codes[starts[0]:]
        hashes = mix(np.add.reduceat(values, starts - starts[0]))
        lengths = np.add.reduceat(in_word[starts[0]:], starts - starts[0], dtype=np.int64)
        last = codes[starts + lengths - 1]
        yield Words(at, np.searchsorted(starts, bounds[at:to + 1] - low), hashes, last)


class HashIndex:
    """Positions of 64-bit keys in a fixed sorted set, looked up in bulk."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(np.asarray(keys, np.uint64))
        self.shift = np.uint64(64 - max(12, int(len(self.keys) * 8).bit_length()))
        self.present = np.zeros(1 << (64 - int(self.shift)), bool)
        self.present[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(where, position): the elements of ``hashes`` that are keys, and which keys."""
        where = np.flatnonzero(self.present[hashes >> self.shift])
        if not len(self.keys) or not len(where):
            return where[:0], where[:0]
        position = np.searchsorted(self.keys, hashes[where])
        position[position == len(self.keys)] = 0
        hit = self.keys[position] == hashes[where]
        return where[hit], position[hit]
