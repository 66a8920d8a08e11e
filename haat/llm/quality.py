"""Text quality without hand labels.

Simple rules each vote good, bad or nothing on a text.  Expectation-maximisation over the
counts of all vote patterns in the corpus estimates how often each rule is right, and from
that how likely each text is good.  These likelihoods are the labels of a linear scorer over
hashed features, which also judges texts on which the rules say little."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.linear import HashedGrams, fit_linear
from haat.llm.near_duplicates import WHITE_SPACE
from haat.llm.samples import sampled_texts
from haat.llm.storage import materialise
from haat.llm.toxicity import distinct
from haat.llm.words import TextSlice, WordHasher, runs_of_words, text_slices

#: What each rule measures, with the values up to which it votes good and from which bad.
RULES = (
    ("symbols per character", 0.01, 0.03), ("capitals per letter", 0.08, 0.3), ("exclamation marks per word", 0.02, 0.1),
    ("bars per word", 0.01, 0.05), ("repeated runs of three words", 0.1, 0.3), ("words equal to the one before", 0.03, 0.1),
    ("repeated words", 0.6, 0.75), ("distance of the mean word length from 6 letters", 1.2, 2.5),
)
BINS = 12
#: A rule votes bad on at most this share of good texts.  Without the limit, a rare kind of
#: bad text that only one rule sees would pass for good text on which that rule errs.
FALSE_ALARMS = 5e-4
MOST_TEXTS = 5000


def measures(hasher: WordHasher, part: TextSlice) -> np.ndarray:
    """A row of the rules' measures for each text; not a number where a rule does not apply."""
    words, n = hasher.split(part), len(part.offsets) - 1
    row = np.repeat(np.arange(n), np.diff(words.bounds))
    table = np.zeros((256, 7), np.int8)
    table[list(b"#$%&*|~^<>{}\\@=_+"), 0] = 1
    table[65:91, 1] = table[33, 2] = table[124, 3] = 1
    table[65:91, 4] = table[97:123, 4] = table[0xC3:, 4] = 1  # a letter counts at its first byte
    table[0xD6:, 5] = 1  # after Latin, Greek, Cyrillic and Armenian letters
    table[0xE2, 4:6] = 0  # dashes, quotes and signs
    table[:128, 6] = table[192:, 6] = 1
    totals = np.zeros((n, 7))
    for k in range(7):
        running = np.r_[0, np.cumsum(table[part.data, k], dtype=np.int64)]
        totals[:, k] = np.diff(running[part.offsets])
    count = np.maximum(1, np.diff(words.bounds))
    runs, begin = runs_of_words(words, 3)
    per_run = np.maximum(1, np.diff(begin))
    run_row = np.repeat(np.arange(n), np.diff(begin))
    twin = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])][:len(row)]
    begins = np.r_[0, np.cumsum(table[part.data, 6], dtype=np.int64)]
    length = np.bincount(row, begins[words.ends] - begins[words.starts], n) / count
    length[totals[:, 5] > 0.2 * totals[:, 4]] = np.nan  # words of other scripts have other lengths, or no spaces between them
    return np.column_stack([
        totals[:, 0] / np.maximum(1, totals[:, 6]), totals[:, 1] / np.maximum(1, totals[:, 4]), totals[:, 2] / count,
        totals[:, 3] / count, 1 - np.bincount(distinct(run_row, runs)[0], minlength=n) / per_run,
        np.bincount(row, twin, n) / count, 1 - np.bincount(distinct(row, words.hashes)[0], minlength=n) / count, np.abs(length - 6)])


def votes(values: np.ndarray) -> np.ndarray:
    """1 (good), 0 (bad) or 2 (no vote) of each rule."""
    low, high = np.array([r[1] for r in RULES]), np.array([r[2] for r in RULES])
    return np.where(values <= low, 1, np.where(values >= high, 0, 2))


PLACES = 3 ** np.arange(len(RULES))


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Chance of being good for each vote pattern (a row of ``patterns``)."""
    good = np.where((patterns == 0).sum(1) > 0, 0.1, 0.9)
    for _ in range(steps):
        prior = np.clip((counts @ good) / counts.sum(), 1e-3, 1 - 1e-3)
        odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        for k in range(patterns.shape[1]):
            against, spoke = patterns[:, k] == 0, patterns[:, k] != 2  # a rule that abstains says nothing
            share = lambda w: (counts[against] @ w[against] + 1) / (counts[spoke] @ w[spoke] + 2)
            alarm, caught = min(share(good), FALSE_ALARMS), share(1 - good)
            odds += np.where(against, np.log(alarm / caught), np.where(spoke, np.log((1 - alarm) / (1 - caught)), 0))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


class QualityModel:
    def __init__(self, texts: pa.Array, good: dict[int, float]):
        self.hasher, self.grams = WordHasher(WHITE_SPACE), HashedGrams(np.where(np.arange(256) == 0, 32, np.arange(256)))
        values = np.concatenate([measures(self.hasher, part) for part in text_slices(texts)])
        target = np.array([good.get(int(p), 0.5) for p in votes(values) @ PLACES])
        features = np.hstack([self.grams.shares(texts), self._binned(values)])
        fitted = fit_linear(features, target, penalty=3.0)
        split = len(fitted) - 1 - len(RULES) * BINS
        self.weights, self.levels, self.constant = fitted[:split, None].astype(np.float32), fitted[split:-1], fitted[-1]

    @staticmethod
    def _binned(values: np.ndarray) -> np.ndarray:
        """A 0/1 column for each measure and range of it, relative to the rule's limits."""
        level = np.minimum(BINS - 1, np.nan_to_num(6 * values / np.array([r[2] for r in RULES]), nan=-1).astype(int))
        return (level[:, :, None] == np.arange(BINS)).reshape(len(values), -1).astype(np.float32)

    def scores(self, part: TextSlice) -> np.ndarray:
        total = self.grams.scores(part, self.weights)[:, 0] + self._binned(measures(self.hasher, part)) @ self.levels
        return 1 / (1 + np.exp(-np.clip(total + self.constant, -30, 30)))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better text) and ``good`` (0.5 or more) for each
    row of ``docs`` (``doc_id``, ``text``).

    Votes are counted over all documents; the scorer learns from at most ``MOST_TEXTS``.  A
    text that is null or has no words scores 0.  If no text has words, all do."""
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            found = [votes(measures(hasher, part)) @ PLACES for part in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found or [[]]), pa.int32())],
                                             names=["doc_id", "pattern"])

    voted = plain.where(r"text rlike '\\S'").mapInArrow(vote, "doc_id long, pattern int")
    voted = materialise(voted, "votes")
    rows = voted.groupBy("pattern").agg(F.count("*").alias("n")).collect()
    codes, counts = np.array([r.pattern for r in rows], int), np.array([r.n for r in rows], float)
    model = None
    if len(rows):
        good = dict(zip(codes.tolist(), estimate(codes[:, None] // PLACES % 3, counts).tolist()))
        bad = [code for code, chance in good.items() if chance < 0.5]
        labels = voted.select("doc_id", (~F.col("pattern").isin(bad)).cast("int").alias("label"))
        texts = sampled_texts(plain, labels, MOST_TEXTS // 2, MOST_TEXTS).toArrow()["text"].combine_chunks()
        model = QualityModel(texts, good) if len(texts) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in text_slices(batch.column("text")):
                words = model.hasher.split(part) if model else None
                found.append(np.where(np.diff(words.bounds) > 0, model.scores(part), 0.0) if model else np.zeros(len(part.offsets) - 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found or [[]]), pa.float64())],
                                             names=["doc_id", "score"])

    return plain.mapInArrow(score, "doc_id long, score double").withColumn("good", F.col("score") >= 0.5)
