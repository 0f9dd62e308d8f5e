"""Words, lines and shingles of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, line breaks, vertical tab
and form feed.  Those are all ASCII, so words can be cut on bytes.  Arrow hands
a batch of texts to Python as one byte buffer with offsets; the functions here
work on that buffer and never make a Python object per word.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Spans are hashed over slices of about this many bytes, so memory does not grow with the text.
SLICE_BYTES = 1 << 17
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_RANDOM = np.random.default_rng(20240501)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A-Z counted as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
_PLACES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Texts(NamedTuple):
    """Texts in one byte buffer: text k is `data[bounds[k]:bounds[k + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word spans in the buffer; the words of text k are numbers `first[k]` to `first[k + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The buffer of an Arrow string column; null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def text_batches(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows with about `limit` bytes of column `text`; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        total, row = np.cumsum(lengths, dtype=np.int64), 0
        while row < len(total):
            before = total[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(total, before + limit, "right")))
            part = batch.slice(row, stop - row)
            yield part, texts_of(part.column("text"))
            row = stop


def words_of(texts: Texts, breaks: np.ndarray = SPACES) -> Words:
    """All maximal runs of bytes that `breaks` does not mark, never across two texts."""
    inside = ~breaks[texts.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds))


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(SLICE_BYTES + 1, base, np.uint64)) for base in (_BASE, _BASE_INVERSE))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and low bits of them are as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from differences of one running polynomial sum; spans stand in order."""
    out = np.empty(len(starts), np.uint64)
    powers, inverse = _powers()
    row = 0
    while row < len(starts):
        begin = starts[row]
        stop = int(np.searchsorted(ends, begin + SLICE_BYTES, "right"))
        if stop <= row:  # one span longer than a slice
            digest = hashlib.blake2b(_plain(data[begin : ends[row]], values), digest_size=8).digest()
            out[row], row = int.from_bytes(digest, "little"), row + 1
            continue
        size = int(ends[stop - 1] - begin)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[begin : begin + size]] * powers[:size], out=sums[1:])
        a, b = starts[row:stop] - begin, ends[row:stop] - begin
        out[row:stop] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
        row = stop
    return mixed(out)


def _plain(span: np.ndarray, values: np.ndarray) -> bytes:
    return span.tobytes().lower() if values is FOLDED_VALUES else span.tobytes()


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and each run's first word number."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _PLACES[k]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:count] == text[size - 1 : size - 1 + count]
    return mixed(total[inside]), np.flatnonzero(inside)


def short_text_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash over all words of each text that has some, but fewer than `size`; and those texts' numbers."""
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    total = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        some = counts[short] > k
        total[some] += hashes[first[:-1][short[some]] + k] * _PLACES[32 + k]
    return mixed(total + counts[short].astype(np.uint64)), short


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of `flags` between neighbouring bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class WordTable:
    """Values of distinct words, computed when a word first appears and kept for later batches.

    `compute` gets the buffer and the spans of new words and returns one row of
    values for each.  The table starts anew when it would exceed `limit` words.
    """

    def __init__(self, width: int, compute: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], limit: int):
        self.compute, self.limit, self.known = compute, limit, {}
        self.values = np.zeros((1024, width), np.float32)

    def rows(self, texts: Texts, found: Words) -> np.ndarray:
        """The row in `values` of every word, A-Z counted as a-z; valid until the next call."""
        hashes = span_hashes(texts.data, found.starts, found.ends, FOLDED_VALUES)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.limit:
            self.known.clear()
        rows = np.array([self.known.get(key, -1) for key in distinct.tolist()], np.int64)
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self.known) + np.arange(len(new))
        self.known.update(zip(distinct[new].tolist(), rows[new].tolist(), strict=True))
        if len(self.known) > len(self.values):
            more = np.zeros((2 * len(self.known) - len(self.values), self.values.shape[1]), np.float32)
            self.values = np.concatenate([self.values, more])
        if len(new):
            self.values[rows[new]] = self.compute(texts.data, found.starts[at[new]], found.ends[at[new]])
        return rows[inverse]
