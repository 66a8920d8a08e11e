"""Row-level building blocks shared by the jobs: one-row report assembly, positions,
last-write-wins per key, insert-if-new, appends with fresh ids, and deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haat.sources.versions import keep


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge single-row aggregates that have disjoint columns into one row.

    Each part is a global aggregate (exactly one row, even on empty input).  They are
    stacked with ``unionByName`` and folded with ``first(ignorenulls)``, so the report
    needs no cartesian product and the final step sees one row per part."""
    cols: list[str] = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def time_pieces(ts: str) -> list[Column]:
    """Pieces of a timestamp for numbering rows in time order: its day, hour and second."""
    return [F.date_trunc(unit, ts) for unit in ("day", "hour", "second")]


def positions(df: DataFrame, order: list[Column], name: str = "position", partition: list[str] | None = None,
              pieces: list[Column] | None = None, descending: bool = False) -> DataFrame:
    """Add a 1-based position in ``order``, restarting per ``partition`` key if given.

    ``pieces`` are values, coarse to fine, that sort as the leading order keys do (``descending`` if
    those do), such as the day, hour and second of a timestamp.  Rows are numbered within their finest
    piece; each piece starts after the pieces before it in the next coarser one, and so on.  So no task
    sorts more rows than the finest piece holds or adds up more counts than a coarser one has parts;
    only the coarsest pieces of a partition key all meet.  Without pieces the numbering runs
    per partition (or, with no partition, in a single task, which is meant for bounded
    inputs only: a fixed catalog, the agents, a top-k page)."""
    keys = list(partition or [])
    if not pieces:
        w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    names = [f"__piece{i}" for i in range(len(pieces))]
    # The joins below leave out rows without a key or piece.  Left out here, the counts of all levels are one step.
    cut = df.withColumns(dict(zip(names, pieces))).where(reduce(Column.__and__, [F.col(c).isNotNull() for c in keys + names]))
    counts = cut.groupBy(*keys, *names).agg(F.count(F.lit(1)).alias("__n"))
    starts = None
    for depth in range(len(names)):
        *above, last = names[:depth + 1]
        before = Window.partitionBy(*keys, *above).orderBy(F.col(last).desc() if descending else F.col(last).asc())
        level = counts if depth == len(names) - 1 else counts.groupBy(*keys, *above, last).agg(F.sum("__n").alias("__n"))
        level = level.select(*keys, *above, last, F.coalesce(
            F.sum("__n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__ahead"))
        if starts is not None:
            level = level.join(starts, keys + above).withColumn("__ahead", F.col("__ahead") + F.col("__start")).drop("__start")
        starts = level.withColumnRenamed("__ahead", "__start")
    within = Window.partitionBy(*keys, *names).orderBy(*order)
    return cut.withColumn("__in_piece", F.row_number().over(within)).join(starts, keys + names).withColumn(
        name, F.col("__start") + F.col("__in_piece")).drop(*names, "__in_piece", "__start")


def top(df: DataFrame, order: list[Column], limit: int, offset: int = 0, name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order`` with their position.

    ``orderBy().limit()`` plans as a per-partition top-k plus a final merge, so only
    ``offset+limit`` rows per partition ever move."""
    page = df.orderBy(*order).limit(offset + limit)
    ranked = page.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) > offset)


def top_stored(df: DataFrame, key: str, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """``top`` of a table that may hold copies of its rows: of rows with the same ``key``, the first counts.

    Copies stand side by side in ``order``, so the first rows as stored hold the page unless
    copies fill it; then the search goes on without the keys found.  No row outside the pages moves."""
    pages, found, size = [], [], 2 * (limit + offset)
    while len(found) < limit + offset:
        known = F.when(F.col(key).isNull(), F.lit(None in found)).otherwise(F.col(key).isin([k for k in found if k is not None]))
        pages.append(keep((df.where(~known) if found else df).orderBy(*order).limit(size), "page"))
        keys = [r[0] for r in pages[-1].select(key).collect()]
        found += set(keys)
        if len(keys) < size:
            break
    first = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    rows = reduce(DataFrame.unionByName, pages, df.limit(0)).withColumn("__copy", first).where("__copy = 1").drop("__copy")
    return top(rows, order, limit, offset)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], value_cols: list[str],
                   count_name: str | None = None) -> DataFrame:
    """Last write wins: per key, the value columns of the row greatest in ``order``.

    Planned as a hash aggregate of ``max_by(struct(values), struct(order))`` with a
    map-side partial step, so a hot key is pre-reduced before the shuffle and an
    explicit null in the winning row overwrites."""
    ordering = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in value_cols]), ordering).alias("__w")
    aggs = [winner]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("__w")[c].alias(c) for c in value_cols],
                      *([count_name] if count_name else []))


def written(column: str, name: str | None = None, when: Column | None = None) -> Column:
    """A value that a change writes, for ``update_attributes``; a null is written like any other
    value.  Where ``when`` does not hold, the change leaves the attribute alone."""
    value = F.struct(F.col(column).alias("value"))
    return (value if when is None else F.when(when, value)).alias(name or column)


def update_attributes(df: DataFrame, changes: DataFrame, key: str, columns: list[str], order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Last write wins, attribute by attribute: each of ``columns`` takes the latest value that
    ``changes`` writes to it (see ``written``), in ``order``, for the row whose ``id`` is ``key``.

    Changes of all kinds go into one table, so a row is updated in one join, whatever wrote to
    it.  They are reduced before the shuffle."""
    by = F.struct(*order)
    last = changes.groupBy(F.col(key).alias("__key")).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), by)).alias(f"__{c}") for c in columns])
    return df.join(last, df["id"] == last["__key"], "left").select(*[
        F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.value")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def insert_ignore(existing: DataFrame, new: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Rows of ``new`` whose unique key is not in ``existing``; within ``new`` the first
    by ``order`` wins.  Returns only the rows to insert."""
    first = _first_per_key(new, key, order)
    return first.join(existing.select(*key).distinct(), key, "left_anti")


def _first_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    ordering = F.struct(*[F.col(c) for c in order])
    others = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("__w"))
    return agg.select(*key, *[F.col("__w")[c].alias(c) for c in others]).select(*df.columns)


def with_new_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[str],
                 pieces: list[Column]) -> DataFrame:
    """Number appended rows consecutively after the largest stored id, in ``order``.
    ``pieces`` split the numbering as in ``positions``.  ``new_row`` counts the new rows from 1."""
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = positions(new, [F.col(c) for c in order], name="new_row", pieces=pieces)
    return numbered.withColumn(id_col, (base + F.col("new_row")).cast("bigint"))


def carry_forward(df: DataFrame, key: list[str], order: list[str], value: Column, bucket: Column,
                  name: str, inclusive: bool = True) -> DataFrame:
    """Per key, the last non-null ``value`` at (or, with ``inclusive=False``, strictly
    before) each row in ``order`` - a "last known value" scan.

    Computed in two levels so a hot key is never one sorted partition: first within
    (key, bucket) - ``bucket`` is a coarse value that increases with the order, such as
    the UTC day - then each bucket takes the last value of the buckets before it from a
    small per-(key, bucket) table."""
    frame_end = Window.currentRow if inclusive else -1
    b = df.withColumn("__b", bucket).withColumn("__v", value)
    local_w = Window.partitionBy(*key, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    b = b.withColumn("__local", F.last("__v", ignorenulls=True).over(local_w))
    per_bucket = b.groupBy(*key, "__b").agg(F.max_by("__v", F.when(F.col("__v").isNotNull(),
                                                                   F.struct(*[F.col(c) for c in order]))).alias("__last"))
    carry_w = Window.partitionBy(*key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__before", F.last("__last", ignorenulls=True).over(carry_w)).drop("__last")
    out = b.join(per_bucket, [*key, "__b"], "left")
    return out.withColumn(name, F.coalesce("__local", "__before")).drop("__b", "__v", "__local", "__before")


def replace_rows(df: DataFrame, delete_keys: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Delete rows by key, then insert corrected rows (columns matched by name)."""
    kept = df.join(delete_keys.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(new.select(*df.columns))
