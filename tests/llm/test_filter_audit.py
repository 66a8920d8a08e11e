"""Filter audit against one document at a time, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from haat.llm.filter_audit import audit_filters, measure


def plain_measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [len(text or ""), len(re.findall("[A-Z]", text or "")), len(re.findall(r"[#$%&*|]", text or "")), len(words), len(set(words))]


def made_up(rng, n):
    """Short and long texts, copies, odd spaces, symbols and long words with equal ends."""
    words = ["a", "A", "bb", "Bb", "é", "日本語", " ", "x" * 40, "x" * 20 + "y" + "x" * 19, "longer-than-8", "😀", "|", "\x00", "\u0085"] + [f"w{i}" for i in range(200)]
    texts = [None, "", " \t\n", "word", "x" * 300]
    for _ in range(n):
        some = words if rng.random() < 0.5 else words[14:]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n", "\t\v "]).join(rng.choices(some, k=rng.choice([3, 50, 70, 400]))))
    return texts


def test_measures_equal_regular_expressions():
    texts = made_up(random.Random(1), 60)
    for limit in (1 << 20, 500, 40):  # one slice, some slices, long texts in pieces
        assert measure(pa.array(texts, pa.string()), limit).tolist() == [plain_measure(t) for t in texts]


def expected(docs, labels):
    good, toxic = ({i for i, *of in labels if of[k] == 1 and i is not None} for k in (0, 1))
    out, judged = {}, []
    for doc_id, source, text in docs:
        points, capitals, symbols, words, different = plain_measure(text)
        copy = any((i is not None and (doc_id is None or i < doc_id)) and (t or "") == (text or "") for i, _, t in docs)
        judged.append((doc_id, source or "", {f for f, bad in zip("ABCDE", (words < 50, 100 * different < 65 * words, 100 * capitals > 5 * points, symbols > 0, copy)) if bad}))
    for part in {p for _, p, _ in judged}:
        rows, shapley = [(i, fails) for i, p, fails in judged if p == part], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, own in enumerate(order, 1):
                removed = [r for r in left if own in r[1]]
                left = [r for r in left if own not in r[1]]
                shapley[own] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), sum(own in f for _, f in rows) - len(removed), sum(f == {own} for _, f in rows),
                                                   sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_equals_one_document_at_a_time(spark):
    rng = random.Random(2)
    texts = made_up(rng, 40)
    docs = [(i, rng.choice(["s1", "s2", None, ""]), rng.choice(texts)) for i in range(150)]
    docs += docs[:5] + [(None, "s1", texts[7]), (None, "s3", "alone"), (3, "s9", docs[3][2])]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1), (4, 1, 0)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").selectExpr("*", "'x' as fails", "1 as good").repartition(4)
    got = {(r[0], r[1], r[2]): list(r)[3:] for r in audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert got == expected(docs, labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
