"""Words and character n-grams of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are walked in slices that end between words, so memory does not follow
the longest text.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
GROUP_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint8)
_IN_WORD = ~np.isin(_BYTES, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
_EXACT = _BYTES.astype(np.uint64) + np.uint64(1)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _EXACT + np.uint64(32), _EXACT)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = np.cumprod(known, dtype=np.uint64)
    return _powers[base][:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Stretches:
    """Hash any stretch of a sequence from one running sum; equal stretches hash alike."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = powers(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of each window of ``width`` elements, by its first position."""
        count = max(len(self.sums) - width, 0)
        inverse = powers(pow(_BASE, -1, 1 << 64), count)
        return mix((self.sums[width : width + count] - self.sums[:count]) * inverse)


class Slice(NamedTuple):
    """Words of a stretch of the column: byte bounds, row of each word, and the stretch's bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    stretches: Stretches

    def word_hashes(self) -> np.ndarray:
        return self.stretches.hash(self.start, self.end)

    def char_grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and word index of every run of ``width`` characters inside a word."""
        first = np.flatnonzero((self.data & 0xC0) != 0x80)  # not a UTF-8 continuation byte
        begin, stop = first[:-width], first[width:]
        if len(first) >= width > 0:  # the run that ends with the slice
            begin, stop = np.append(begin, first[-width]), np.append(stop, len(self.data))
        if not len(self.start):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        starts = np.zeros(len(self.data), np.int32)
        starts[self.start] = 1
        word = (np.cumsum(starts, dtype=np.int32) - 1)[begin]
        inside = (word >= 0) & (stop <= self.end[word])
        return self.stretches.hash(begin[inside], stop[inside]), word[inside]


def _column(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(texts.buffers()[2] or b"", np.uint8)


def _slices(offsets: np.ndarray, data: np.ndarray, fold: bool) -> Iterator[Slice]:
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        stop = min(at + SLICE_BYTES, last)
        row_end = offsets[np.searchsorted(offsets, stop)]
        while stop < row_end and _IN_WORD[data[stop]]:
            stop += 1
        part = data[at:stop]
        inside = _IN_WORD[part]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        breaks = offsets[(offsets > at) & (offsets < stop)] - at
        before[breaks], after[breaks - 1] = False, False
        start = np.flatnonzero(inside & ~before)
        yield Slice(
            part,
            start,
            np.flatnonzero(inside & ~after) + 1,
            np.searchsorted(offsets, start + at, side="right") - 1,
            Stretches((_FOLDED if fold else _EXACT)[part]),
        )
        at = stop


def slices(texts: pa.Array, fold: bool = True) -> Iterator[Slice]:
    """Walk a text column in slices; ``fold`` hashes A-Z as a-z."""
    if len(texts):
        yield from _slices(*_column(texts), fold)


def word_groups(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in groups of about ``GROUP_BYTES``: first row, end row, word hashes, row of each word."""
    if not len(texts):
        return
    offsets, data = _column(texts)
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(offsets) - 1)
        parts = list(_slices(offsets[first : end + 1], data, fold))
        hashes = np.concatenate([np.empty(0, np.uint64), *(s.word_hashes() for s in parts)])
        rows = np.concatenate([np.empty(0, np.int64), *(s.row + first for s in parts)])
        yield first, end, hashes, rows
        first = end


def positions(rows: np.ndarray) -> np.ndarray:
    """Position of each word within its own text, for words in text order."""
    if not len(rows):
        return rows
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
