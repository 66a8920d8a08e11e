"""Mixing to target weights: exact targets, sums as near as any subset, repeatable draws."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

from haat.llm.mixing import fit_lengths, mix_sources, nearest_sum, source_targets


def test_targets_share_what_full_sources_leave():
    assert source_targets([100, 100, 100], [5, 2, 1]) == [Fraction(1500, 8), 75, Fraction(300, 8)]
    assert source_targets([10, 1000, 1000], [5, 2, 1]) == [30, 1320, 660]
    assert source_targets([1, 2, 1000], [5, 2, 1]) == [3, 6, 994]
    assert source_targets([0, 0], [5, 2]) == [0, 0] and source_targets([], []) == []


def test_no_subset_comes_nearer():
    rng = random.Random(1)
    for _ in range(200):
        lengths = rng.sample(range(1, 30), 4)
        counts = [rng.randrange(1, 4) for _ in lengths]
        words = rng.randrange(sum(a * b for a, b in zip(lengths, counts)) + 1)
        gaps = [abs(words - sum(a * n for a, n in zip(lengths, some))) for some in product(*(range(n + 1) for n in counts))]
        taken = nearest_sum(lengths, counts, words)
        assert all(0 <= t <= n for t, n in zip(taken, counts))
        assert abs(words - sum(a * n for a, n in zip(lengths, taken))) == min(gaps)


def test_lengths_keep_their_proportions():
    lengths, counts = [0, 3, 50, 400, 9000], [70, 30000, 20000, 3000, 40]
    for words in (0, 3, 5000, 1_000_003, 2_600_007):
        taken = fit_lengths(lengths, counts, words)
        assert sum(a * n for a, n in zip(lengths, taken)) == words
        assert all(0 <= t <= n for t, n in zip(taken, counts)) and not taken[0]
    share = [t / n for t, n in zip(fit_lengths(lengths, counts, 1_345_000), counts)]
    assert all(abs(s - share[3]) < 0.07 for s in share[1:])


def test_mix_meets_the_targets(spark):
    rng = random.Random(5)
    docs = [(i, rng.choice(["a", "a", "a", "b", "c", None, ""]), " ".join(["w"] * rng.choice([0, 1, 7, 30, 31]))) for i in range(900)]
    docs += [(1000, "tiny", "one word  two\n"), (1001, "void", None), (None, "a", "x y"), (None, "a", "x y"), (5, "b", "again")]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as part")
    weights = (7, 6, 5, 4, 3, 2, 1)  # all different, so each source has a target of its own
    rows = mix_sources(table.repartition(5), weights).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(table.repartition(2), weights).collect()), key=str)
    assert len(rows) == len(docs)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    source = {doc_id: name for doc_id, name, _ in docs[:902]}
    for row in rows:
        assert row.taken in [row.size * k for k in range(4)]
        name = source.get(row.doc_id, "a")
        if row.doc_id != 5:
            target[name] = row.target
        taken[row.target] += row.taken
        size[row.target] += row.size
    names = sorted((n for n in target if n is not None)) + [None]
    assert names == ["", "a", "b", "c", "tiny", "void", None]
    totals = [size[target[n]] for n in names]
    assert [target[n] for n in names] == [float(t) for t in source_targets(totals, weights)]
    assert all(abs(taken[t] - t) <= 1 for t in taken)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
