"""Order-dependent jobs checked against plain Python folds over small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from haat.operators.rows import carry_forward, positions, time_pieces

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def at(minutes: float) -> str:
    return (T0 + dt.timedelta(minutes=minutes)).isoformat(sep=" ")


def brute_cart(actions):
    q = 0
    for a in actions:
        if a == "add":
            q += 1
        elif a == "inc" and q > 0:
            q += 1
        elif a == "dec" and q > 0:
            q -= 1
    return q


def brute_windows(times, limit=5, span=15):
    out, start, n = [], None, 0
    for t in times:
        if start is None or t >= start + span:
            start, n = t, 0
        n += 1
        out.append((start, n, n > limit))
    return out


def test_carry_forward_matches_a_sequential_scan(spark):
    rng = random.Random(11)
    rows = []
    for k in range(4):
        for i in range(200):
            value = i if rng.random() < 0.1 else None
            rows.append((k, T0 + dt.timedelta(hours=rng.randint(0, 24 * 5)), i, value))
    df = spark.createDataFrame(rows, "k int, t timestamp, i int, v int")
    got = carry_forward(df, ["k"], ["t", "i"], F.col("v"), F.to_date("t"), "last").collect()
    expected = {}
    for k in range(4):
        last = None
        for r in sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2])):
            if r[3] is not None:
                last = r[3]
            expected[(k, r[2])] = last
    assert {(r.k, r.i): r["last"] for r in got} == expected


def test_bucketed_positions_equal_a_global_numbering(spark):
    rng = random.Random(5)
    rows = [(i, T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 9))) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, t timestamp")
    got = positions(df, [F.col("t").desc(), F.col("id").desc()], pieces=[F.to_date("t")], descending=True).collect()
    ranked = sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)
    assert {r.id: r.position for r in got} == {r[0]: i + 1 for i, r in enumerate(ranked)}
    levels = positions(df, [F.col("t"), F.col("id")], pieces=time_pieces("t")).collect()
    assert {r.id: r.position for r in levels} == {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}


def test_numbering_counts_its_rows_once_and_leaves_out_those_without_a_time(spark, scratch):
    rows = [(i, None if i == 3 else T0 + dt.timedelta(minutes=7 * i)) for i in range(40)]
    spark.createDataFrame(rows, "id int, t timestamp").write.parquet(f"{scratch}/rows")
    numbered = positions(spark.read.parquet(f"{scratch}/rows"), [F.col("t"), F.col("id")], pieces=time_pieces("t"))
    assert {r.id: r.position for r in numbered.collect()} == {i: i + (i < 3) for i in range(40) if i != 3}
    final = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 2  # one to count the rows of all pieces, one to number them
