"""Benchmark search against a brute-force scan for every window."""

import random
import re

from haat.llm import decontamination
from haat.llm.decontamination import benchmark_hits, contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, size=13):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        m = min(size, len(own))
        windows = {tuple(own[i:i + m]) for i in range(len(own) - m + 1)} if own else set()
        for i in range(len(doc) - m + 1):
            if tuple(doc[i:i + m]) in windows:
                hit.update(range(i, i + m))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def made_up(seed):
    """Texts over a tiny vocabulary, so that partial and repeated matches are common."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice(["Ab", "b,", "é", "c3", "d"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 2, 5, 13, 14, 30]))) for i in range(12)] + [(90, None), (91, "--"), (92, "Ab b é")]
    quotes = [text for _, text in items if text]
    docs = [(i, f"{say(rng.randrange(60))} | {rng.choice(quotes)} {say(5)}" if i % 7 else None) for i in range(2, 60)]
    return items, docs + [docs[3], (None, "Ab b é"), (1000, say(3000))]


def test_equals_brute_force(spark, monkeypatch):
    for seed, per_pass in ((1, 4_000_000), (2, 60)):  # one pass, then several
        monkeypatch.setattr(decontamination, "PASS_CHARS", per_pass)
        items, docs = made_up(seed)
        got = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
        assert (sorted(map(str, [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got]))
                == sorted(map(str, [(i, *brute(t, items)) for i, t in docs])))


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "x")], "doc_id long, text string, n_hit string")
    none = spark.createDataFrame([], "item_id long, text string")
    row = contaminated(benchmark_hits(docs, none)).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (3, 0, [], False)
    assert benchmark_hits(docs.limit(0), none).count() == 0
