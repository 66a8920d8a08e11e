"""Benchmark passages inside documents, found by Wu-Manber search over words.

The test strings are all windows of consecutive words of the benchmark items.  A table of
word pairs says how far the search may jump without missing a window: a pair that occurs
in no window lets it skip a whole window's length.  Where no jump is possible, the pair at
the window's end selects the few windows that end so, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.words import WordHasher, runs_of_words, text_slices

#: Bytes of ASCII text that are not part of a word: all but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Benchmark text that one search pass holds; a larger benchmark takes several passes.
PASS_CHARS = 4_000_000
TABLE_BITS = 20
#: Positions that one cursor searches; the cursors of a slice advance together.
STRETCH = 512


class WindowSearch:
    """All windows of ``length`` words of some items."""

    def __init__(self, length: int, windows: np.ndarray, items: np.ndarray):
        """``windows``: word hashes, a row for each window; ``items``: whose window it is."""
        self.length, self.block = length, min(2, length)
        suffix = self._pair(windows, length - 1)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.windows, self.items = suffix[order], windows[order], items[order]
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, np.int16)
        for end in range(self.block - 1, length):  # the last ones allow the shortest jumps
            self.shift[self._slot(self._pair(windows, end))] = length - 1 - end

    def _pair(self, words: np.ndarray, end) -> np.ndarray:
        """Hash of the block that ends at column ``end`` of rows, or at positions of one row."""
        last = words[:, end] if words.ndim == 2 else words[end]
        if self.block == 1:
            return last
        return last * np.uint64(0x9E3779B97F4A7C15) + (words[:, end - 1] if words.ndim == 2 else words[end - 1])

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        return (pair >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every occurrence of a window inside one row of ``words``."""
        lo, hi = bounds[:-1] + self.length - 1, bounds[1:]  # where a window may end
        parts = np.maximum(0, -(-(hi - lo) // STRETCH))
        row = np.repeat(np.arange(len(lo)), parts)
        at = lo[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        stop, ends = np.minimum(at + STRETCH, hi[row]), []
        while len(at):
            jump = self.shift[self._slot(self._pair(words, at))]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            at, stop = at[at < stop], stop[at < stop]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        suffix = self._pair(words, end)
        low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, side="right")
        end, low, same = end[high > low], low[high > low], (high - low)[high > low]
        end, window = np.repeat(end, same), np.repeat(low - (np.cumsum(same) - same), same) + np.arange(same.sum())
        for k in range(self.length):
            equal = words[end - k] == self.windows[window, self.length - 1 - k]
            end, window = end[equal], window[equal]
        return end - self.length + 1, self.items[window]


def searches(texts: pa.Array, window_words: int) -> list[WindowSearch]:
    """One search for the full windows, and one for each length of shorter items."""
    hasher, rows = WordHasher(NOT_ALPHANUMERIC), {}
    for part in text_slices(texts):
        words = hasher.split(part)
        for i in range(len(words.bounds) - 1):
            own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
            if len(own):
                size = min(window_words, len(own))
                rows.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(own, size), part.first + i))
    return [WindowSearch(size, np.concatenate([w for w, _ in own]),
                         np.concatenate([np.full(len(w), i) for w, i in own])) for size, own in rows.items()]


def _spans(covered: np.ndarray) -> np.ndarray:
    """Start and end of each run of covered words, one after the other."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """Where whole documents repeat benchmark items (``item_id``, ``text``).

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``spans`` (first word and word after the last of each hit
    run, alternating) and ``items`` (ids of items with occurring windows, sorted as text).

    Words are runs of letters, digits and non-ASCII characters, lower-cased A-Z.  An item of
    fewer words than a window is one window.  A null or wordless text has no words and no
    hits; a null or wordless item is never found.  Repeated rows each get their own row.
    The benchmark is held in memory in parts of ``PASS_CHARS`` characters: each part is one
    more pass over the documents' rows, inside the same stage."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS) or 1
    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    done = "n_words long, n_hit long, spans array<int>, items array<string>"
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        last = k == passes - 1
        out = out.mapInArrow(_search_pass(part, window_words, last), f"doc_id long, {'' if last else 'text string, '}{done}")
    return out


def _search_pass(items: pa.Table, window_words: int, last: bool):
    """Adds what ``items`` hit to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(items["item_id"].to_pylist(), object)
        found_by, hasher = searches(items["text"], window_words), WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            earlier = {c: batch.column(c).to_pylist() for c in ("spans", "items") if c in batch.schema.names}
            counts, hits, spans, own = [], [], [], []
            for part in text_slices(batch.column("text")):
                words = hasher.split(part)
                edge = np.zeros(len(words.hashes) + 1, np.int32)
                at, whose = [], []
                for search in found_by:
                    start, item = search.find(words.hashes, words.bounds)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + search.length, -1)
                    at.append(start)
                    whose.append(item)
                covered = np.cumsum(edge[:-1]) > 0
                at, whose = np.concatenate(at or [[]]).astype(np.int64), np.concatenate(whose or [[]]).astype(np.int64)
                row = np.searchsorted(words.bounds, at, side="right") - 1
                hit_rows = set(row.tolist())
                for i in range(len(words.bounds) - 1):
                    n = int(words.bounds[i + 1] - words.bounds[i])
                    inside, ids = np.zeros(0, np.int32), []
                    before = earlier["spans"][part.first + i] if earlier else None
                    if i in hit_rows or before:
                        mine = covered[words.bounds[i]:words.bounds[i + 1]].copy()
                        for a, b in zip((before or [])[::2], (before or [])[1::2]):
                            mine[a:b] = True
                        inside = _spans(mine)
                        ids = sorted({*names[whose[row == i]], *(earlier["items"][part.first + i] if earlier else [])})
                    counts.append(n)
                    hits.append(int((inside[1::2] - inside[::2]).sum()))
                    spans.append(inside)
                    own.append(ids)
            kept = ["doc_id"] if last else ["doc_id", "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()),
                 pa.array(spans, pa.list_(pa.int32())), pa.array(own, pa.list_(pa.string()))],
                names=[*kept, "n_words", "n_hit", "spans", "items"])

    return run


def contaminated(hits: DataFrame, percent: int = 5) -> DataFrame:
    """``hits`` with ``contaminated``: at least ``percent`` of the words, and one, are hit."""
    return hits.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words"))
