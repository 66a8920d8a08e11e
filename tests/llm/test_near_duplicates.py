"""Near-duplicate classes against all pairs, on made-up texts."""

import random

from haat.llm import near_duplicates as nd


def classes(docs, size, similarity=0.8):
    sets = {}
    for doc_id, text in docs:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
                    low = min(root[a], root[b])
                    changed |= root[a] != low or root[b] != low
                    root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up():
    """Exact copies, chains of edits, short texts and texts without words."""
    rng, docs = random.Random(4), [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO"), (1005, "one")]
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 30, 120]))]
        for k in range(12):
            docs.append((group * 50 + k, " ".join(words)))
            if k % 3:
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return docs


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 5)  # groups span several blocks
    docs = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as component_id").repartition(4)
    for size in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(table, size).collect()}
        assert got == classes(docs, size)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    table = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(table).collect())
    assert got == [(0, 0, False), (0, 2, False), (2, 2, True), (2, 2, True)]
    assert nd.near_duplicates(table.limit(0)).count() == 0
