"""Word splitting and hashing over whole Arrow text columns, without Python strings.

A text column is one byte buffer with an offset per row. Words are runs of
bytes that are not separators; each gets a 64-bit polynomial hash from prefix
sums over the buffer, so the cost per byte does not depend on word lengths.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WINDOW = 1 << 20
BASE = 0x9E3779B97F4A7C13
MASK = (1 << 64) - 1

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = SPACES.copy()
PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base & MASK, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return run(BASE), run(pow(BASE, -1, 1 << 64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the row offsets into them (null rows are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_window(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = max(WINDOW, 1 << int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the buffer starts and ends. Words never cross rows."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[lasts] = inside[lasts]
    return starts, np.flatnonzero(closes) + 1


def words(data: np.ndarray, offsets: np.ndarray,
          separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each row has.

    Words never cross rows. A-Z count as a-z. The buffer is read in windows
    that end between words, so memory beyond the result stays small.
    """
    starts, ends = word_spans(data, offsets, separators)
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word, given where the words start and end."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + WINDOW, side="right")))
        part = slice(first, last)
        hashes[part] = _hash_window(data[low:ends[last - 1]], starts[part] - low, ends[part] - low)
        first = last
    return hashes


def row_ranges(offsets: np.ndarray, limit: int = 1 << 22):
    """Consecutive row ranges of at most ``limit`` bytes (a longer row stands alone)."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, stop
        start = stop
