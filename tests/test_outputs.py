"""Written outputs and approximate reports: versions, JSON export, sketches, job stream."""

from __future__ import annotations

import json
import os
import re
from haat.sources.versions import committed_versions, keep, latest_version, read_version, write_tables
from tests.rows import spark_rows


def test_a_version_is_visible_only_after_its_commit(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert latest_version(spark, scratch) is None
    # A half-written version: files exist, no commit row.
    df.write.parquet(os.path.join(scratch, "2024-01-30", "t"))
    assert latest_version(spark, scratch) is None
    write_tables(scratch, "2024-01-31", {"t": df, "u": df})
    assert latest_version(spark, scratch) == "2024-01-31"
    assert read_version(spark, scratch, "u").count() == 1
    assert committed_versions(spark, scratch).count() == 1


def test_kept_rows_are_read_by_kind(spark):
    rows = [("order", 1, "a"), ("cart", 2, "b"), (None, 3, "c"), ("order", 4, None)]
    table = spark.createDataFrame(rows, "kind string, seq bigint, body string")
    kept = keep(table, "requests", split_by="kind")
    assert kept.columns == table.columns and spark_rows(kept) == spark_rows(table)
    assert "PartitionFilters: [isnotnull(kind" in kept.where("kind = 'order'")._jdf.queryExecution().executedPlan().toString()
    assert keep(table.limit(0), "requests", split_by="kind").count() == 0
