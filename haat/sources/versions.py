"""Versioned table folders with an all-or-nothing commit.

A version is a set of tables written under ``<root>/<version>/<table>``.  After every
table of the version is written, one row is appended to ``<root>/_commits``; readers
only consider versions listed there, so a job that dies half-way leaves nothing
visible, and rewriting the same version (a replayed stream batch) overwrites the same
folders.  Everything goes through Spark's own readers and writers, so the root can be
any file system the cluster reaches.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.session import work_dir
from haat.sources.schemas import DAY_COLUMNS, TABLES, schema_of


def table_path(root: str, version: str, name: str) -> str:
    return os.path.join(root, str(version), name)


def write_tables(root: str, version: str, tables: dict[str, DataFrame],
                 day_columns: dict[str, str] | None = None, parallel_writes: int = 4) -> dict[str, str]:
    """Write each table of a version, then commit it.  Large time-stamped tables are
    partitioned by the UTC day of their time column.  Returns the written paths."""
    days = DAY_COLUMNS if day_columns is None else day_columns

    def write(item):
        name, df = item
        path = table_path(root, version, name)
        if name in days and days[name] in df.columns:
            # Rebalance by day before writing: each day folder gets a few files instead
            # of one file per writing task, and adaptive execution splits a busy day
            # over several tasks and merges quiet days.
            dated = df.withColumn("day", F.to_date(days[name])).hint("rebalance", "day")
            dated.write.mode("overwrite").partitionBy("day").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return name, path

    if not tables:
        return {}
    # The tables are independent Spark jobs; submitting them together lets the scheduler
    # overlap them.  The commit row is written only after every one has finished.
    with ThreadPoolExecutor(max_workers=min(len(tables), parallel_writes)) as pool:
        written = dict(pool.map(write, tables.items()))
    commit(next(iter(tables.values())).sparkSession, root, version, sorted(tables))
    return written


def keep(df: DataFrame, name: str, split_by: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.  For a step from which several
    tables derive: none of them repeats its work, or depends on an executor that may be lost.

    ``split_by`` is a text column with few values.  Whoever asks for one of them reads only its rows.
    An empty text comes back as null."""
    path = work_dir(df.sparkSession, name)
    if split_by:
        df.hint("rebalance", split_by).write.partitionBy(split_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def commit(spark: SparkSession, root: str, version: str, names: list[str]) -> None:
    row = [(str(version), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), names)]
    spark.createDataFrame(row, "version string, committed_at timestamp, tables array<string>") \
        .coalesce(1).write.mode("append").parquet(os.path.join(root, "_commits"))


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    schema = "version string, committed_at timestamp, tables array<string>"
    try:
        return spark.read.schema(schema).parquet(os.path.join(root, "_commits"))
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_version(spark: SparkSession, root: str) -> str | None:
    row = committed_versions(spark, root).agg(F.max("version")).first()
    return row[0] if row else None


def read_version(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """A table of a committed version (the latest one by default), without the ``day`` that
    its folders are split by."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    kind = name.removesuffix("_new")
    reader = spark.read.schema(schema_of(kind)) if kind in TABLES else spark.read  # an empty table has no file to ask
    found = reader.parquet(table_path(root, version, name))
    return found.drop("day") if name in DAY_COLUMNS else found


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, keeping null fields as ``null`` (Spark drops them by
    default) and empty arrays as ``[]``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
