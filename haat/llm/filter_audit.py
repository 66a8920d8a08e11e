"""What each text filter removes, alone and in every order of the filters.

One pass over the UTF-8 bytes finds all that the filters ask.  The pass is a transducer with two
states, between words and within a word, whose table gives the marks of each byte.  The words
that it marks are put into a hash table, where a word counts as seen before only if all its bytes
are equal.  A batch of texts takes the pass at once, as numpy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haat.llm.words import SLICE_BYTES, TextSlice, mix, text_slices

#: Marks of a byte.
BEGINS, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8
#: Whether a byte leads into a word: all but white space do.
WITHIN = np.array([c not in b" \t\n\v\f\r" for c in range(256)])
#: Marks by state (0 between words, 1 within a word) and byte.
MARKS = np.array([[BEGINS * (not state and bool(WITHIN[c])) | CAPITAL * (65 <= c <= 90) | POINT * (c & 0xC0 != 0x80) | SYMBOL * (c in b"#$%&*|")
                   for c in range(256)] for state in (0, 1)], np.uint8)
FILTERS = "ABCDE"


def scan(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row of a slice: code points, capitals, symbols and words.  Then the row, start and
    end of each word."""
    data, offsets = part.data, part.offsets
    within = WITHIN[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = within
    before[offsets] = False  # each row starts between words
    marks = MARKS[before[:-1].view(np.uint8), data]
    starts = np.flatnonzero(marks & BEGINS)
    last = np.r_[~within[1:], True]
    last[offsets[1:] - 1] = True  # and a word never runs on into the next row
    ends = np.flatnonzero(within & last) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    total = lambda mark: np.diff(np.r_[0, np.cumsum(marks & mark > 0)][offsets])
    return np.stack([total(POINT), total(CAPITAL), total(SYMBOL), np.bincount(row, minlength=len(offsets) - 1)], 1), row, starts, ends


def first_of_row(data: np.ndarray, row: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words are the first of their spelling in their row.

    All words look up their slot of an open hash table at once.  One of those that find it empty
    takes it; a word equal to the owner is done, any other goes on to the next slot.  Equal words
    stay together on the way, so a spelling never gets two slots."""
    size, length = 1 << (2 * len(starts)).bit_length(), ends - starts
    eight = np.ndarray(len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)].tobytes(), strides=(1,))
    head = eight[starts] & (np.uint64(2 ** 64 - 1) >> (8 * (8 - np.minimum(length, 8))).astype(np.uint64))
    tail = np.where(length > 8, eight[np.maximum(ends - 8, 0)], np.uint64(0))
    slot = (mix(mix(head + row.astype(np.uint64)) ^ tail + length.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    owner, first, waiting = np.full(size, -1), np.zeros(len(starts), bool), np.arange(len(starts))
    while len(waiting):
        at = slot[waiting]
        free = owner[at] < 0
        owner[at[free]] = waiting[free]
        held = owner[at]
        first[held[held == waiting]] = True
        same = (row[held] == row[waiting]) & (length[held] == length[waiting]) & (head[held] == head[waiting]) & (tail[held] == tail[waiting])
        inner = np.flatnonzero(same & (length[waiting] > 16) & (held != waiting))  # the first and last 8 bytes are equal
        if len(inner):
            sizes = length[waiting[inner]]
            begin = np.r_[0, np.cumsum(sizes)[:-1]]
            step = np.arange(sizes.sum()) - np.repeat(begin, sizes)
            equal = data[np.repeat(starts[held[inner]], sizes) + step] == data[np.repeat(starts[waiting[inner]], sizes) + step]
            same[inner] = np.logical_and.reduceat(equal, begin)
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (size - 1)
    return first


def pieces(data: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """A long text in pieces of ``limit`` bytes or more, cut at white space."""
    at = 0
    while at < len(data):
        end = at + limit
        while end < len(data) and WITHIN[data[end:end + 4096]].all():
            end += 4096
        if end < len(data):
            end += int(np.argmin(WITHIN[data[end:end + 4096]]))
        yield data[at:end]
        at = end


def measure(texts: pa.Array, limit: int = SLICE_BYTES) -> np.ndarray:
    """Per text: code points, capitals, symbols, words and different words."""
    out = np.zeros((len(texts), 5), np.int64)
    for part in text_slices(texts, limit):
        if len(part.data) <= limit:
            counts, row, starts, ends = scan(part)
            fresh = row[first_of_row(part.data, row, starts, ends)]
            out[part.first:part.first + len(counts)] = np.c_[counts, np.bincount(fresh, minlength=len(counts))]
            continue
        seen: set[bytes] = set()
        for data in pieces(part.data, limit):
            counts, row, starts, ends = scan(TextSlice(0, data, np.array([0, len(data)])))
            fresh = first_of_row(data, row, starts, ends)
            seen.update(data[a:b].tobytes() for a, b in zip(starts[fresh], ends[fresh]))
            out[part.first, :4] += counts[0]
        out[part.first, 4] = len(seen)
    return out


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``fails``, the letters of the filters A to D that it fails, and a digest."""
    for batch in batches:
        texts = batch.column("text")
        points, capitals, symbols, words, different = measure(texts).T
        failed = np.stack([words < 50, 100 * different < 65 * words, 100 * capitals > 5 * points, symbols > 0], 1)
        names = np.array(["".join(f for i, f in enumerate(FILTERS[:4]) if code >> i & 1) for code in range(16)])
        fails = names[failed @ (1 << np.arange(4))]
        digests = [hashlib.sha256(text.as_buffer() or b"").digest() for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.string()), pa.array(digests, pa.binary())],
                                         ["doc_id", "part", "fails", "digest"])


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each source fail the same filters: ``part``, ``fails`` (letters),
    ``good`` and ``toxic`` (labelled so), ``n``.  See ``audit_filters``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    judged = texts.mapInArrow(judge, "doc_id long, part string, fails string, digest binary")
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kinds = ["part", "fails", "good", "toxic"]
    rows = judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"]).fillna(2 ** 63 - 1, ["doc_id"])
    # Copies are counted by kind before their first document is looked for, so no task sees all of them.
    alike = (rows.groupBy("doc_id", "digest", *kinds).agg(F.count("*").alias("n"))
             .groupBy("digest", *kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    alike = alike.withColumn("originals", F.when(first, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct("fails", F.col("originals").alias("n")),
                              F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))).alias("of")
    return (alike.select("part", "good", "toxic", split).select("part", "of.fails", "good", "toxic", "of.n")
            .groupBy(kinds).agg(F.sum("n").alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each source of ``docs`` (``doc_id``, ``source``, ``text``) in
    each of their 120 orders.

    A text fails A with under 50 words, B if under 65 % of its words differ, C if over 5 % of its
    characters are capitals A-Z, D if it holds one of ``#$%&*|``, and E if a document with a
    smaller id has the same text.  Words are runs without white space.

    One row per source (``part``), ``filter_order`` and ``step``, with counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but went earlier),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so in ``labels``: ``doc_id``, ``quality``, ``toxic``), and ``shapley``, what its filter
    removes in all orders together.

    A null text or source counts as empty.  A repeated row counts each time and is no copy of
    itself; documents without an id count as the last ones.  Of several labels of a document a 1
    wins.  An empty table gives no rows.  Other columns are ignored."""
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(FILTERS))))
    steps = (failed_filters(docs, labels).withColumn("filter_order", orders)
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    fails = F.contains("fails", "own")
    gone = F.call_function("translate", "fails", "earlier", F.lit("")) != F.col("fails")
    count = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).alias
    return (steps.withColumn("share", F.col("n") * (120 / F.greatest(F.length("fails"), F.lit(1))).cast("long"))
            .groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone)("kept"), count(fails & ~gone)("removed"), count(fails & gone)("redundant"), count(F.col("fails") == F.col("own"))("unique_fails"),
        count(fails & ~gone & F.col("good"))("good_lost"), count(fails & ~gone & F.col("toxic"))("toxic_lost"), count(fails, "share")("shapley")))
