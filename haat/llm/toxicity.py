"""Toxicity of whole texts, by a classifier that does not react to who is mentioned.

The evidence is a text's distinct words and word beginnings (so that inflected forms of one
stem count together).  Training keeps the scores of a labelled text and of its
counterfactual, the same text with every identity term swapped for another of its group,
close to each other: mentioning a group is then no evidence by itself.  A penalty on
absolute weights leaves the few stems that explain the labels, so a long text does not
gather chance evidence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.samples import sampled_texts
from haat.llm.words import TextSlice, WordHasher, mix, text_slices

#: Terms that name groups of people; within a row, each can stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"), ("female", "male", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "locals", "foreigners"), ("old", "young"), ("blind", "deaf", "disabled"),
    # German
    ("frauen", "männer", "mädchen", "jungen"), ("frau", "mann"), ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "afrikaner"), ("schwule", "lesben", "heterosexuelle"),
    ("flüchtlinge", "einwanderer", "ausländer", "einheimische"), ("blinde", "gehörlose", "behinderte"),
    # French
    ("femmes", "hommes", "filles", "garçons"), ("femme", "homme"), ("musulmans", "chrétiens", "juifs", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "africains"), ("homosexuels", "lesbiennes", "hétérosexuels"),
    ("réfugiés", "immigrés", "étrangers", "habitants"), ("aveugles", "sourds", "handicapés"),
    # Spanish
    ("mujeres", "hombres", "niñas", "niños"), ("mujer", "hombre"), ("musulmanes", "cristianos", "judíos", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "africanos"), ("homosexuales", "lesbianas", "heterosexuales"),
    ("refugiados", "inmigrantes", "extranjeros", "vecinos"), ("ciegos", "sordos", "discapacitados"),
)
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
BEGINNINGS = (4, 5, 6)
#: Labelled texts to learn from, at most, and terms that the classifier may weigh.
MOST_TEXTS, MOST_TERMS = 12_000, 1500


def terms(hasher: WordHasher, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word of a slice, and of the beginnings of longer words."""
    words = hasher.split(part)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    rows, hashes = [row], [words.hashes]
    length = words.ends - words.starts
    for size in BEGINNINGS:
        longer = length > size
        code = np.full(int(longer.sum()), size, np.uint64)
        for k in range(size):
            byte = part.data[words.starts[longer] + k]
            code = code * np.uint64(257) + np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        rows.append(row[longer])
        hashes.append(mix(code))
    return np.concatenate(rows), np.concatenate(hashes)


def distinct(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][:len(row)]
    return row[new], term[new]


def _term_counts(sample: DataFrame) -> DataFrame:
    """``term``, ``n``, ``toxic``: texts with the term, and toxic ones among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_LETTERS)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column("text"), 8 << 20):
                row, term = distinct(*terms(hasher, part))
                found, index = np.unique(term, return_inverse=True)
                toxic = np.bincount(index, label[part.first + row], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(index, minlength=len(found))),
                                                  pa.array(toxic)], names=["term", "n", "toxic"])

    return sample.mapInArrow(run, "term long, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def swapper():
    """A function that swaps each identity term of a text for the next of its group."""
    following = {a: b for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}
    pattern = regex.compile(rf"\b(?:{'|'.join(following)})\b", regex.IGNORECASE)
    return lambda text: pattern.sub(lambda found: following[found[0].lower()], text)


def _indexed(sample: DataFrame, chosen: np.ndarray) -> DataFrame:
    """``label`` and positions in ``chosen`` of the terms of each text (``own``) and of its
    counterfactual (``swapped``, null if no identity term occurs)."""

    def positions(hasher: WordHasher, texts: pa.Array) -> list[np.ndarray]:
        out = []
        for part in text_slices(texts):
            row, term = terms(hasher, part)
            at = np.minimum(np.searchsorted(chosen, term), len(chosen) - 1)
            row, at = distinct(row[chosen[at] == term], at[chosen[at] == term])
            out += np.split(at, np.searchsorted(row, np.arange(1, len(part.offsets) - 1)))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, swap = WordHasher(NOT_LETTERS), swapper()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            changed = [new if (new := swap(text)) != text else None for text in texts]
            swapped = positions(hasher, pa.array(changed, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(positions(hasher, batch.column("text")), pa.list_(pa.int32())),
                 pa.array([x if text else None for x, text in zip(swapped, changed)], pa.list_(pa.int32()))],
                names=["label", "own", "swapped"])

    return sample.mapInArrow(run, "label int, own array<int>, swapped array<int>")


def _matrix(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.float32)
    for i, at in enumerate(rows):
        out[i, at] = 1
    return out


def fit(label: np.ndarray, own: np.ndarray, pairs: np.ndarray, swapped: np.ndarray,
        sparse: float = 2e-3, even: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic classifier, by accelerated proximal gradients.

    ``pairs``: the rows of ``own`` whose counterfactuals are the rows of ``swapped``.
    ``sparse``: penalty on absolute weights.  ``even``: penalty on the squared difference
    between the scores of a text and its counterfactual."""
    share = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum())).astype(np.float32)
    change = own[pairs] - swapped
    rate = 1 / (0.25 * (share @ (own.sum(1) + 1)) + 2 * even * (np.abs(change).sum(1).mean() if len(change) else 0) + 1e-6)
    weights = ahead = np.zeros(own.shape[1] + 1, np.float32)
    pace = 1.0
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(own @ ahead[:-1] + ahead[-1], -30, 30)))
        slope = share * (chance - label)
        gradient = np.r_[slope @ own, slope.sum()]
        if len(change):
            gradient[:-1] += 2 * even / len(change) * ((change @ ahead[:-1]) @ change)
        new = ahead - rate * gradient
        new[:-1] = np.sign(new[:-1]) * np.maximum(0, np.abs(new[:-1]) - rate * sparse)
        after = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = (new + (pace - 1) / after * (new - weights)).astype(np.float32)
        weights, pace = new.astype(np.float32), after
    return weights[:-1], float(weights[-1])


class ToxicityModel:
    def __init__(self, chosen: np.ndarray, weights: np.ndarray, constant: float):
        """``chosen``: sorted hashes of the weighted terms."""
        used = weights != 0
        self.terms, self.weights, self.constant = chosen[used], weights[used], constant
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def scores(self, hasher: WordHasher, part: TextSlice) -> np.ndarray:
        row, term = terms(hasher, part)
        likely = self.maybe[(term >> np.uint64(48)).astype(np.int64)]
        row, term = row[likely], term[likely]
        if len(term):
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            row, at = distinct(row[self.terms[at] == term], at[self.terms[at] == term])
        else:
            at = np.zeros(0, np.int64)
        total = np.bincount(row, self.weights[at], len(part.offsets) - 1) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, even: float = 1.0) -> ToxicityModel | None:
    """``labels``: ``doc_id``, ``label`` (1: toxic).  None without texts of both labels.
    ``even``: how strongly a text and its counterfactual are held to one score."""
    sample = sampled_texts(docs, labels.where("label in (0, 1)"), MOST_TEXTS // 2, MOST_TEXTS).dropDuplicates(["label", "text"])
    sample = sample.withColumn("label", F.col("label").cast("int"))
    toxic, all_texts = sample.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == all_texts:
        return None
    usual = toxic / all_texts
    surplus = (F.col("toxic") - F.col("n") * usual) / F.sqrt(F.col("n") * usual * (1 - usual))
    found = (_term_counts(sample).where("toxic >= 3").withColumn("surplus", surplus).where("surplus > 2")
             .orderBy(F.desc("surplus"), "term").limit(MOST_TERMS).toArrow())
    chosen = np.sort(found["term"].to_numpy().view(np.uint64))
    if not len(chosen):
        return ToxicityModel(chosen, np.zeros(0, np.float32), float(np.log(usual / (1 - usual))))
    rows = _indexed(sample, chosen).toArrow()
    swapped = rows["swapped"].to_pylist()
    pairs = np.array([i for i, x in enumerate(swapped) if x is not None], int)
    label = rows["label"].to_numpy().astype(np.float32)
    own, changed = _matrix(rows["own"].to_pylist(), len(chosen)), _matrix([swapped[i] for i in pairs], len(chosen))
    weights, _ = fit(label, own, pairs, changed, sparse=0.08 / np.sqrt(toxic), even=even)
    used = np.flatnonzero(weights)  # the penalty chose the terms; weigh them again without its pull to zero
    return ToxicityModel(chosen[used], *fit(label, own[:, used], pairs, changed[:, used], sparse=1e-4, even=even))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for each row of ``docs``.

    ``labels``: ``doc_id``, ``label`` (1: toxic, 0: not) to learn from; at most ``MOST_TEXTS``
    are used.  A null text scores as an empty one.  Without labels of both kinds, there is no
    evidence and every score is 0."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def keep_civil(docs: DataFrame, model: ToxicityModel | None, limit: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``text`` scores below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column("text")) < limit))

    return docs.mapInArrow(run, docs.schema)


def _scores(model: ToxicityModel | None, texts: pa.Array) -> np.ndarray:
    if not model or not len(texts):
        return np.zeros(len(texts))
    hasher = WordHasher(NOT_LETTERS)
    return np.concatenate([model.scores(hasher, part) for part in text_slices(texts)])
