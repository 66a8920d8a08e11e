"""Near-duplicate documents: one-permutation MinHash, banded buckets and exact links.

1. Each text becomes its set of word shingles, as 64-bit hashes.  Texts with equal sets
   are one node from here on, so thousands of exact copies cost one row.
2. One permutation of the hashes fills all signature bins at once: a bin holds the
   smallest hash that falls into it, and an empty bin takes the value of a bin that a
   hash of its own number picks (optimal densification).
3. Bands of the signature are buckets.  A bucket gives one star: an edge from each member
   to the smallest, never all pairs.
4. The stars' connected parts are small groups that hold every candidate pair.  Inside a
   group, shared shingles are counted exactly for all its texts at once, in blocks of
   bounded size, and only links that reach the similarity stay.
5. Connected components of these links are the classes of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.components import connected_components
from haat.llm.storage import materialise
from haat.llm.words import WordHasher, mix, runs_of_words, text_slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ROWS_PER_BAND, BANDS = 6, 36
#: A block of texts that are compared at once holds about so many texts, and shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 1500, 1_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``size`` words."""
    hasher = WordHasher(WHITE_SPACE)
    for part in text_slices(column, 1 << 18):
        runs, begin = runs_of_words(hasher.split(part), size)
        for i in range(len(begin) - 1):
            one = np.sort(runs[begin[i]:begin[i + 1]])
            yield one[np.r_[True, one[1:] != one[:-1]]] if len(one) else one


class Signature:
    """One-permutation MinHash with optimal densification."""

    def __init__(self, rows: int = ROWS_PER_BAND, bands: int = BANDS):
        self.rows, self.bins = rows, rows * bands
        self.edges = np.array([i * (1 << 64) // self.bins for i in range(self.bins)], np.uint64)
        salt = np.arange(self.bins, dtype=np.uint64)
        self.picks = [(mix(salt + np.uint64(k << 20)) % np.uint64(self.bins)).astype(np.int64) for k in range(1, 4097)]

    def bins_of(self, one: np.ndarray) -> np.ndarray:
        """``one``: sorted and not empty.  A bin is a range of hashes, so its smallest member
        is the first one at or after the range's start."""
        at = np.searchsorted(one, self.edges)
        filled = at < np.r_[at[1:], len(one)]
        source, empty = np.arange(self.bins), np.flatnonzero(~filled)
        for picks in self.picks:  # with one filled bin, a bin stays empty with a chance of 6e-9
            if not len(empty):
                break
            pick = picks[empty]
            found = filled[pick]
            source[empty[found]] = pick[found]
            empty = empty[~found]
        source[empty] = np.flatnonzero(filled)[0]
        return one[at[source]]

    def bands_of(self, one: np.ndarray) -> np.ndarray:
        """One bucket number for each band."""
        rows, out = self.bins_of(one).reshape(-1, self.rows), np.arange(self.bins // self.rows, dtype=np.uint64)
        for k in range(self.rows):
            out = mix(out * np.uint64(3) + rows[:, k])
        return out


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, null for none) and ``bands``."""
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = Signature()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for one in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(one))
                keys.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest() if len(one) else None)
                bands.append(signature.bands_of(one).view(np.int64) if len(one) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def linked_in_block(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of texts whose sets reach the similarity: counts of shared shingles for
    all pairs at once, from products of 0/1 matrices with a bounded number of columns."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    few = (uses > 1) & (uses <= 16)  # rare shingles: add their few pairs one by one
    order = np.argsort(column, kind="stable")
    begin = np.r_[0, np.cumsum(uses)]
    for count in range(2, 17):
        starts = begin[:-1][few & (uses == count)]
        members = row[order[starts[:, None] + np.arange(count)]]
        for i in range(count):
            for j in range(i + 1, count):
                np.add.at(shared, (members[:, i], members[:, j]), 1)
    many = np.flatnonzero(uses > 16)
    for k in range(0, len(many), 4096):
        part = many[k:k + 4096]
        dense = np.zeros((len(sets), len(part)), np.float32)
        at = np.repeat(begin[part] - np.r_[0, np.cumsum(uses[part])[:-1]], uses[part]) + np.arange(uses[part].sum())
        dense[row[order[at]], np.repeat(np.arange(len(part)), uses[part])] = 1
        shared += np.triu(dense @ dense.T, 1)
    i, j = np.nonzero(shared)
    inter = shared[i, j].astype(np.int64)
    percent = round(similarity * 100)
    linked = 100 * inter >= percent * (sizes[i] + sizes[j] - inter)
    return i[linked], j[linked]


def stars(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    """The links' classes as edges from each member to the smallest id of its class."""
    order = np.argsort(ids, kind="stable")
    root = np.empty(len(ids), np.int64)
    root[order] = np.arange(len(ids))
    start = root.copy()
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = np.minimum(root, root[order[root]])
        if (root == before).all():
            break
    moved = root != start
    return pd.DataFrame({"a": ids[moved], "b": ids[order[root[moved]]]})


def exact_links(docs: DataFrame, groups: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """``a``, ``b``: links that connect every pair of similar texts inside a group.

    ``groups``: ``doc_id``, ``n_shingles``, ``component``.  A large group is dealt into
    blocks, and each pair of blocks is compared by one task."""
    blocks = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n"))
    dealt = (groups.join(blocks, "component")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int"))
             .select("doc_id", "component", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")))
    wanted = groups.select("doc_id")
    schema = "doc_id long, shingles binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [one.tobytes() for one in shingle_sets(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())],
                                             names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id", "left_semi")
    rows = (texts.mapInArrow(run, schema).join(dealt, "doc_id")
            .select("doc_id", "shingles", "component", F.least("own", "other").alias("x"),
                    F.greatest("own", "other").alias("y")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        i, j = linked_in_block([np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity)
        return stars(group["doc_id"].to_numpy(), i, j)

    return rows.groupBy("component", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Classes of near-duplicate texts over a whole document table (``doc_id``, ``text``).

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of
    ``shingle_words`` words, lower-cased A-Z), ``component_id`` (smallest id that links of
    at least ``similarity``, in whole percent, reach) and ``kept`` (true for that document).

    A text of fewer words is one shingle.  A null text, or one without words, has none and
    is linked with nothing.  Repeated rows are copies of each other.  Rows without an id
    keep a null ``component_id`` unless a document with an id has the same words, and are
    not kept.  Other columns are ignored.  A pair right at the similarity goes unseen by
    all bands with a chance of about 2 in 100,000."""
    all_docs = materialise(sketches(docs, shingle_words), "sketches")
    sets = all_docs.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = materialise(sets, "sets")
    members = sets.select("node", F.posexplode("bands").alias("band", "bucket"))
    centres = members.groupBy("band", "bucket").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = members.join(centres, ["band", "bucket"]).where("node != b").select(F.col("node").alias("a"), "b")
    groups = connected_components(edges).join(
        sets.select("node", "n_shingles"), "node").select(F.col("node").alias("doc_id"), "n_shingles", "component")
    classes = connected_components(exact_links(docs, groups, shingle_words, similarity))
    named = sets.select("set_key", "node").join(classes, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return (all_docs.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(False)).alias("kept")))
