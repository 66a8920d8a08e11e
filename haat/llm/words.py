"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A text column arrives from Spark as Arrow batches.  ``text_slices`` cuts a batch into
slices of bounded size and ``WordHasher.split`` finds every word of a slice and hashes
it without making Python strings, so the cost is a few nanoseconds a byte.

Hashes are deterministic across workers.  Two different words share a hash with a
chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


class TextSlice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their UTF-8 bytes, one
    after the other, and where each row starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; a longer text is a slice
    of its own.  A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of row i, in order; ``starts`` and
    ``ends`` are their byte positions in the slice."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordHasher:
    """Splits text into runs of word bytes, lower-cases A-Z and hashes each run."""

    def __init__(self, separators: bytes):
        """``separators``: the bytes that no word contains."""
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        lower = np.arange(256)
        lower[65:91] += 32
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[lower]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        """Powers of the hash base, and of its inverse modulo 2**64, for n positions."""
        if len(self.powers) < n:
            size = 1 << (n - 1).bit_length()
            with np.errstate(over="ignore"):
                self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
                self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)])

    def split(self, part: TextSlice) -> Words:
        data, offsets = part.data, part.offsets
        n = len(data)
        if not n:
            empty = np.zeros(0, np.int64)
            return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), empty, empty)
        self._grow(n + 1)
        word = np.zeros(n + 2, bool)
        word[1:-1] = self.is_word[data]
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True  # a word never runs on into the next row
        starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.inverse[starts])
        return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def hash_word(text: str) -> int:
    """The hash that ``WordHasher.split`` gives a word, for tests and fixed vocabularies."""
    part = next(text_slices(pa.array([text])))
    return int(WordHasher(b"").split(part).hashes[0])


def runs_of_words(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of a row, and where each row's runs
    begin.  A row of fewer words, but not none, has its whole word sequence as one run."""
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.r_[0, np.cumsum(runs)]
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(begin[-1]) - begin[row] + bounds[row]
    last = bounds[row + 1]
    out = np.zeros(len(at), np.uint64)
    padded = np.r_[h, np.zeros(size, np.uint64)]
    for k in range(size):
        term = padded[at + k]
        if len(counts) and counts.min() < size:
            term = np.where(at + k < last, term, np.uint64(0))
        out = mix(out + term + np.uint64(k + 1))
    return out, begin
