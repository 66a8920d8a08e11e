"""Vector search against brute force."""

import numpy as np

from haat.llm import neighbours
from haat.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(0)
    points = np.float32(rng.normal(size=(1500, 12)))
    points[300:700] = points[300]  # many rows share one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12), (9004, [float("inf")] * 12), rows[5]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "0 as rank").repartition(3)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 1500, 50))
    hits = 0
    for query, ranks in found.items():
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]
        assert sorted(ranks) == list(range(1, 11)) and all(abs(far[i] - score) < 1e-9 for i, score in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(best))
    assert hits >= 0.95 * 10 * len(found)
    assert [found[500][k][0] for k in range(1, 11)] == list(range(300, 310))


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 4)
    points = np.float32(np.random.default_rng(1).normal(size=(6000, 48)))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA)
    hits = 0
    for r in nearest_neighbours(table, table.where("vec_id % 200 = 0"), 10).groupBy("query_id").agg({"vec_id": "collect_set"}).collect():
        far = ((points - points[r.query_id]) ** 2).sum(1)
        hits += len(set(r[1]) & set(np.argsort(far)[1:11].tolist()))
    assert hits >= 0.9 * 10 * 30


def test_search_measures_a_centroid_once_for_each_query(monkeypatch):
    rng = np.random.default_rng(2)
    centroids, queries = (np.float32(rng.normal(size=(n, 8))) for n in (300, 40))
    graph, measured, einsum = neighbours.CentroidGraph(centroids), [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda *args: measured.append(einsum(*args)) or measured[-1])
    found, far = graph.search(queries, 20)
    assert sum(x.size for x in measured) <= len(queries) * len(centroids)
    assert np.allclose(far, np.sqrt(((queries[:, None] - centroids[found]) ** 2).sum(2)), atol=1e-3)
    assert (np.diff(far) >= 0).all() and all(len(set(row)) == 20 for row in found.tolist())


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [4.0])], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(table, table.where("vec_id = 2")).orderBy("rank").collect()] == [
        (2, 1, 1, 1.0), (2, 2, 3, 2.0)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
