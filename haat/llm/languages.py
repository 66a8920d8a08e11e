"""Language of a text: first its family, then the language within the family.

A linear support vector machine for each family tells it from the others.  Within a family,
one machine for each pair of languages votes.  All are linear in the text's share of hashed
character sequences, so every machine is one column of a weight table and a text is read once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.linear import HashedGrams, fit_linear
from haat.llm.samples import sampled_texts
from haat.llm.words import text_slices

#: Closely related languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"),
    "indo-aryan": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "dravidian": ("kn", "ta", "te", "ml"),
}
PER_LANGUAGE, MOST_TEXTS = 1200, 5000
UNKNOWN = "und"


def _letters_only() -> np.ndarray:
    classes = np.arange(256)
    classes[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return classes


class LanguageModel:
    def __init__(self, texts: pa.Array, languages: list[str]):
        family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
        self.languages = sorted(set(languages))
        self.family = [family_of.get(code, code) for code in self.languages]
        self.families = sorted(set(self.family))
        self.grams = HashedGrams(_letters_only())
        shares = self.grams.shares(pc.utf8_lower(texts))
        own = np.array([self.languages.index(code) for code in languages], int)
        kin = np.array([self.families.index(name) for name in self.family], int)[own]
        self.pairs = [(a, b) for a, b in combinations(range(len(self.languages)), 2) if self.family[a] == self.family[b]]
        columns = [fit_linear(shares, (kin == k).astype(float), hinge=True) for k in range(len(self.families))]
        for a, b in self.pairs:
            use = (own == a) | (own == b)
            columns.append(fit_linear(shares[use], (own[use] == a).astype(float), hinge=True))
        table = np.array(columns).T
        self.weights, self.constants = table[:-1].astype(np.float32), table[-1]

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """A language and how sure the machines are, 0 to 1, for each text."""
        letter = regex.compile(r"\p{L}")
        texts = pc.fill_null(texts, "")
        for part in text_slices(pc.utf8_lower(texts)):
            margins = self.grams.scores(part, self.weights) + self.constants
            for i, row in enumerate(margins):
                if not letter.search(texts[part.first + i].as_py()):
                    yield UNKNOWN, 0.0
                    continue
                k = int(np.argmax(row[:len(self.families)]))
                members = [m for m, name in enumerate(self.family) if name == self.families[k]]
                support = dict.fromkeys(members, 0.0)
                for (a, b), margin in zip(self.pairs, row[len(self.families):]):
                    if a in support:
                        support[a] += 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
                        support[b] += 1 / (1 + np.exp(np.clip(3 * margin, -30, 30)))
                best = max(members, key=support.get)
                within = support[best] / max(1, len(members) - 1) if len(members) > 1 else 1.0
                yield self.languages[best], float(within / (1 + np.exp(-np.clip(3 * row[k], -30, 30))))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of every whole text of ``docs`` (``doc_id``, ``text``).

    ``labelled``: ``doc_id``, ``lang`` of documents to learn from; at most ``PER_LANGUAGE``
    texts of a language and ``MOST_TEXTS`` in all are used.  Returns one row for each row of
    ``docs``: ``doc_id``, ``lang_pred`` (a learned language; ``und`` with score 0 for a null
    text, one without letters, or if there is nothing to learn from) and ``score``."""
    rows = sampled_texts(docs, labelled.select("doc_id", F.col("lang").alias("label")), PER_LANGUAGE, MOST_TEXTS).toArrow()
    model = LanguageModel(rows["text"].combine_chunks(), rows["label"].to_pylist()) if rows.num_rows else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.predict(batch.column("text"))) if model else [(UNKNOWN, 0.0)] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
