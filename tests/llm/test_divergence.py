"""Source divergence against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from haat.llm import divergence
from haat.llm.divergence import source_divergence, term_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in TERM.findall(text)]


def expected(rows, least_docs, most):
    rows = [tuple(v or "" for v in row) for row in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        texts = [(source, terms_of(text)) for own, source, text in rows if own == lang]
        held = Counter(term for _, terms in texts for term in set(terms))
        kept = [term for term, n in held.items() if n >= least_docs]

        def rates(terms):
            counts = Counter(terms)
            words = sum(counts[t] for t in kept)
            return counts, {t: 1 + 10 ** 9 * (counts[t] + 5) // (words + 5 * len(kept)) for t in kept}

        _, whole = rates(t for _, terms in texts for t in terms)
        own = {s: rates(t for source, terms in texts if source == s for t in terms) for s in {source for source, _ in texts}}
        for source, (counts, p) in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, (_, q) in own.items() if other != source]
            above = [(whole[t] - p[t], t.encode()) for t in kept if counts[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:most])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def made_up():
    """Sources with words of their own, odd characters, nulls and sources without terms."""
    rng = random.Random(3)
    words = ["Haus", "haus", "ÄPFEL", "äpfel", "x1y", "don't", "日本", "tea", "Tea", "\u0085gap", "a b", "zebra", "😀"]
    rows = [("en", "none", "12 34 !"), ("en", "none", None), ("xx", "a", "only once"), ("xx", None, ""), (None, None, None)]
    for i in range(300):
        source = rng.choice(["s1", "s1", "s1", "s2", "S3", "é", None])
        own = words[:4 + len(source or "")] if source != "s1" else words
        rows.append((rng.choice(["en", "de", None]), source, " ".join(rng.choices(own, k=rng.randrange(12))) + rng.choice(["", ".", "\n"])))
    return rows


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up()
    table = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n").repartition(3)
    for least_docs, most in ((5, 4), (30, 50), (1000, 50)):
        got = [tuple(r) for r in source_divergence(table, least_docs, most).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, least_docs, most)
    monkeypatch.setattr(divergence, "RATES", 7)  # several blocks, several turns, several hand-overs
    monkeypatch.setattr(divergence, "PAIRS", 6)
    monkeypatch.setattr(divergence, "HELD_TERMS", 9)
    assert {tuple(r) for r in source_divergence(table, 5, 4).collect()} == expected(rows, 5, 4)


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "Once upon a time, " * 500 + "x" * 5000 + " end"
    whole = term_counts(text.encode())
    monkeypatch.setattr(divergence, "PIECE", 64)
    assert term_counts(text.encode()) == whole == Counter(t.encode() for t in terms_of(text))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
