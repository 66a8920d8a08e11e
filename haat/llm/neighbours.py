"""Approximate nearest neighbours with balanced posting lists.

Vectors are clustered into lists of about equal size.  A vector near the boundary of several
lists is stored in each of them.  A query searches a graph of the lists' centroids, held in memory,
and reads the nearest ones that it finds, but none that is much farther than the first.  How many
and how much farther is fitted on sample queries whose true neighbours are known.  Distances to the
vectors of the lists read are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haat.llm.storage import materialise

#: Vectors of a list, lists at most, and vectors that a task compares with queries at once.
LIST_SIZE, MOST_LISTS, CHUNK = 100, 4096, 20_000
#: Vectors that the centroids are fitted on, at most (about).
SAMPLE = 60_000
#: A vector goes to lists up to so many times as far as the nearest, and to so many at most.
STORE_RATIO, STORE_LISTS = 1.05, 4
#: Queries that reading is fitted on, and the shares of their neighbours that the number of lists and
#: the distance ratio must each let through.
FIT_QUERIES, FIT_COUNT, FIT_RATIO = 400, 0.96, 0.99
#: Neighbouring lists that one task holds, so that a query gets one result from all of them.
SHELF = 64


def balanced_centroids(vectors: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """Centres of clusters of ``size`` vectors at most.  A cluster that is too large is cut at
    the median along the line between the centres of its two halves, so all end up alike."""
    rng, done, open_parts = np.random.default_rng(seed), [], [np.arange(len(vectors))]
    while open_parts:
        part = open_parts.pop()
        own = vectors[part]
        if len(part) <= size:
            done.append(own.mean(0))
            continue
        line = own[rng.integers(len(own))] - own.mean(0)
        for _ in range(6):
            along = own @ line
            upper = along > np.median(along)
            if not upper.any():
                break
            line = own[upper].mean(0) - own[~upper].mean(0)
        order = np.argsort(own @ line, kind="stable")
        open_parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.array(done, np.float32)


class CentroidGraph:
    """Best-first search over a graph that links each centroid to its nearest ones."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids, n = centroids, len(centroids)
        self.squares = (centroids * centroids).sum(1)
        self.links = np.zeros((n, min(degree, n)), np.int32)
        for at in range(0, n, 512):
            far = self.squares - 2 * centroids[at:at + 512] @ centroids.T
            self.links[at:at + 512] = np.argsort(far, 1)[:, :self.links.shape[1]]
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 48)).astype(np.int32))  # clusters lie in tree order

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each query, nearest first, and distances."""
        n, width = len(queries), max(1, min(width, len(self.centroids)))
        own = (queries * queries).sum(1)
        nearest, distances = np.zeros((n, width), np.int32), np.full((n, width), np.inf, own.dtype)
        seen = np.zeros((n, len(self.centroids)), bool)
        at_work = np.arange(n)  # queries that still have centroids to open

        def reach(at: np.ndarray, fresh: np.ndarray) -> np.ndarray:
            """Distances to the fresh ones of the centroids ``at``."""
            row, column = np.nonzero(fresh)
            query, centroid, far = at_work[row], at[row, column], np.full(at.shape, np.inf, own.dtype)
            far[row, column] = own[query] + self.squares[centroid] - 2 * np.einsum("nd,nd->n", queries[query], self.centroids[centroid])
            return far

        found = np.broadcast_to(self.entries, (n, len(self.entries))).copy()
        open_ = np.ones(found.shape, bool)
        far = reach(found, open_)
        seen[:, self.entries] = True
        while len(at_work):
            order = np.argsort(far, 1, kind="stable")[:, :width]
            found, far, open_ = (np.take_along_axis(x, order, 1) for x in (found, far, open_))
            waiting = np.where(open_ & np.isfinite(far), far, np.inf)
            best = waiting.argsort(1)[:, :4]  # open four at a time
            use = np.isfinite(np.take_along_axis(waiting, best, 1))
            busy = use.any(1)
            if not busy.all():
                done = at_work[~busy]
                nearest[done, :found.shape[1]], distances[done, :found.shape[1]] = found[~busy], far[~busy]
                at_work, found, far, open_, best, use = (x[busy] for x in (at_work, found, far, open_, best, use))
            np.put_along_axis(open_, best, False, 1)
            more = np.where(use[:, :, None], self.links[np.take_along_axis(found, best, 1)], self.entries[0])
            more = more.reshape(len(at_work), best.shape[1] * self.links.shape[1])
            more.sort(1)
            fresh = ~seen[at_work[:, None], more]
            fresh[:, 1:] &= more[:, 1:] != more[:, :-1]
            seen[at_work[:, None], more] = True
            far = np.hstack([far, reach(more, fresh)])
            found, open_ = np.hstack([found, more]), np.hstack([open_, fresh])
        return nearest, np.sqrt(np.maximum(distances, 0))


def stored_in(graph: CentroidGraph, vectors: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row of ``vectors`` and list, for each list that stores it."""
    found, far = graph.search(vectors, 32)
    near = far[:, :STORE_LISTS] <= STORE_RATIO * far[:, :1]
    row, column = np.nonzero(near)
    yield from zip(row.tolist(), found[row, column].tolist())


def reading_limits(graph: CentroidGraph, sample: np.ndarray, k: int) -> tuple[int, float]:
    """How many lists a query must read to find its ``k`` nearest vectors, and how much farther than
    the nearest list these are.  In a sample neighbours are farther apart than in the whole table, so
    there the limits find more."""
    queries = sample[:: max(1, len(sample) // FIT_QUERIES)]
    last, near = min(k, len(sample) - 1), []
    parts = np.array_split(sample, -(-len(sample) // 2000))  # small enough for the processor's cache
    for query in queries:
        far = np.concatenate([((part - query) ** 2).sum(1) for part in parts])
        close = np.flatnonzero(~(far > np.partition(far, last)[last]))  # with all that are as far as the last one
        near += close[np.argsort(far[close], kind="stable")][1:last + 1].tolist()
    stored = [[] for _ in near]
    for at in range(0, len(near), 512):
        for row, where in stored_in(graph, sample[near[at:at + 512]]):
            stored[at + row].append(where)
    places, ratios = [k + 1], [1.0]
    for i, query in enumerate(queries):
        far = np.sqrt(((graph.centroids - query) ** 2).sum(1))
        place = np.argsort(np.argsort(far))
        best = np.array([place[lists].min() for lists in stored[i * last:(i + 1) * last]], int)
        places += (best + 1).tolist()
        ratios += (np.sort(far)[best] / max(far.min(), 1e-12)).tolist()
    return int(np.ceil(np.quantile(places, FIT_COUNT))), float(np.quantile(ratios, FIT_RATIO)) + 1e-6


def read_by(graph: CentroidGraph, queries: np.ndarray, most: int, ratio: float) -> Iterator[np.ndarray]:
    """The lists that each query reads, in their order."""
    found, far = graph.search(queries, most)
    for lists, distance in zip(found, far):
        yield np.sort(lists[distance <= ratio * distance[0]])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that have a direction: not null, not zero,
    and without null or non-finite components."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null and size(vector) > 0").where(fine & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (both ``vec_id``,
    ``embedding``): ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (Euclidean distance).

    A query is not its own neighbour.  Ties go to the smaller ``vec_id``.  Rows whose vector is
    null, zero, or has null or non-finite components take no part.  Repeated rows count once,
    and of several vectors with one id the nearest counts; a query's smallest vector asks.
    All vectors must have one length.

    Equal vectors are one entry with its ``k + 1`` smallest ids, which are all that can be in a
    result, so a vector that a third of the rows share costs no more than any other."""
    spark = vectors.sparkSession
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = materialise(usable(vectors).withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
                          .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = materialise(asked.join(asked.groupBy("vector").agg(F.min("vec_id").alias("asks")), "vector"), "queries")
    schema = "query_id long, rank int, vec_id long, score double"
    n = entries.count()
    if not n:
        return spark.createDataFrame([], schema)
    part = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(1_000_000))
    sample = np.array(entries.where(part < int(1e6 * SAMPLE / n)).select("vector").toArrow()["vector"].to_pylist() or
                      [entries.first().vector], np.float32)
    lists = min(MOST_LISTS, -(-n // LIST_SIZE))
    centroids = balanced_centroids(sample, max(1, -(-len(sample) // lists)))
    most, ratio = reading_limits(CentroidGraph(centroids), sample, k)
    parts = -(-n * 2 * SHELF // (len(centroids) * CHUNK))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = CentroidGraph(centroids)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.iloc[at:at + 512]
                rows, where = zip(*stored_in(graph, np.stack(some["vector"]).astype(np.float32)))
                out = some.iloc[list(rows)].copy()
                out["list"] = where
                yield out[["list", "vector", "ids"]]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = CentroidGraph(centroids)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 256):
                some = batch.iloc[at:at + 256]
                for asks, vector, lists in zip(some["asks"], some["vector"], read_by(graph, np.stack(some["vector"]).astype(np.float32), most, ratio)):
                    shelves, first = np.unique(lists // SHELF, return_index=True)
                    rows += [(shelf, asks, vector, part) for shelf, part in zip(shelves, np.split(lists, first[1:]))]
            yield pd.DataFrame(rows, columns=["shelf", "asks", "vector", "lists"])

    # A shelf that holds more vectors than a task should is dealt to parts, each of which all its readers ask.
    postings = entries.mapInPandas(store, "list int, vector array<double>, ids array<long>").withColumns({
        "shelf": F.floor(F.col("list") / SHELF).cast("int"), "part": F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(parts)).cast("int")})
    readers = asked.where("asks = vec_id").mapInPandas(route, "shelf int, asks long, vector array<double>, lists array<int>").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def compare(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(stored):
            stored = stored.sort_values("list")
            table, where = np.stack(stored["vector"]), stored["list"].to_numpy()
            ids, first = stored["ids"].to_numpy(), np.array([some[0] for some in stored["ids"]])
            for asks, vector, lists in zip(asking["asks"], asking["vector"], asking["lists"]):
                rows = np.flatnonzero(np.isin(where, lists))
                rows = rows[np.unique(first[rows], return_index=True)[1]]  # a vector may stand in several of the lists
                far = np.sqrt(((table[rows] - vector) ** 2).sum(1))
                near = np.flatnonzero(far <= np.partition(far, k)[k]) if len(far) > k + 1 else np.arange(len(far))
                for i in near[np.lexsort((first[rows[near]], far[near]))][:k + 1]:
                    out += [(asks, vec_id, far[i]) for vec_id in ids[rows[i]]]
        return pd.DataFrame(out, columns=["asks", "vec_id", "score"])

    found = (readers.groupBy("shelf", "part").cogroup(postings.groupBy("shelf", "part"))
             .applyInPandas(compare, "asks long, vec_id long, score double")
             .groupBy("asks", "vec_id").agg(F.min("score").alias("score")))
    nearest = Window.partitionBy("asks").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "asks").join(found, "asks").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
