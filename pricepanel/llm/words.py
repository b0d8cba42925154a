"""Word positions and 64-bit word hashes for whole columns of text.

Everything works on the UTF-8 bytes of an Arrow column at once, so a task
spends numpy time per byte rather than a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text and rows handled at once; a longer single text is handled alone.
CHUNK_BYTES = 2 << 20
ROW_BITS = 16

# Any odd multiplier above 256 gives a polynomial hash that can be inverted modulo 2^64.
BASE = 0x9E3779B97F4A7C15 | 1
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

# Byte classes: lower-cased byte for ASCII letters, and which bytes belong to words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their text as one byte array and row offsets.

    A NULL text counts as empty.  A slice holds at most ``size`` bytes of text,
    or one row, and fewer than 2 ** ROW_BITS rows.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        buffer = text.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + (1 << ROW_BITS) - 1, len(text))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def _power_tables(factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to 2^16 - 1 of the factor, and of its 2^16th power."""
    tables = []
    for base in (factor, pow(factor, 1 << 16, 1 << 64)):
        powers = np.full(1 << 16, base, dtype=np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    return tables[0], tables[1]


# Two short tables give the power of any position below 2^32, however long a text is.
POWERS = _power_tables(BASE)
INVERSES = _power_tables(pow(BASE, -1, 1 << 64))


def _power(tables: tuple[np.ndarray, np.ndarray], exponent: np.ndarray) -> np.ndarray:
    return tables[0][exponent & 0xFFFF] * tables[1][exponent >> 16]


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of every byte times the power of its position, computed slice by slice."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    for at in range(0, len(data), 1 << 16):
        part = data[at:at + (1 << 16)]
        terms = (part.astype(np.uint64) + np.uint64(1)) * POWERS[0][:len(part)] * POWERS[1][at >> 16]
        terms[:1] += sums[at:at + 1]
        np.cumsum(terms, out=sums[at + 1:at + 1 + len(part)])
    return sums


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of a text chunk: byte span, row and hash of each, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    prefix_sums: np.ndarray
    rows: int

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each word, or of any byte spans."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        return mix((self.prefix_sums[end] - self.prefix_sums[start]) * _power(INVERSES, start))

    def counts(self) -> np.ndarray:
        """Number of words per row."""
        return np.bincount(self.row, minlength=self.rows)


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = ALNUM, lower: bool = True) -> Words:
    """Maximal runs of word bytes; a run never crosses from one row into the next."""
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = len(offsets) - 1
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[filled] = inside[filled]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[offsets[1:][offsets[:-1] < offsets[1:]] - 1] |= inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    end = np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, _prefix_sums(LOWER[data] if lower else data), rows)


def shingles(hashes: np.ndarray, row: np.ndarray, rows: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``width`` words; a text with fewer words is one shingle of them all."""
    if not len(hashes):
        return hashes, row
    count = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    position = np.arange(len(hashes)) - first[row]
    left = count[row] - position
    for step in range(width):
        shifted = np.zeros_like(rolled)
        shifted[:len(hashes) - step] = hashes[step:]
        rolled = np.where(left > step, rolled * SHINGLE_BASE + shifted, rolled)
    keep = (left >= width) | ((position == 0) & (count[row] < width))
    return mix(rolled[keep]), row[keep]
