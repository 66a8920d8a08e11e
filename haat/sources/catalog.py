"""Typed access to the marketplace tables stored as one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.session import use_utc
from haat.sources.schemas import COPY_KEYS, TABLES, schema_of


def read_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table at ``location`` with its declared schema."""
    return spark.read.format(fmt).schema(schema_of(name)).load(location)


def read_jdbc_table(spark: SparkSession, name: str, url: str, table: str, properties: dict[str, str],
                    partition_column: str = "id", lower: int = 1, upper: int = 1, partitions: int = 1) -> DataFrame:
    """Scan one table from a relational database, split into ``partitions`` range reads
    on ``partition_column`` (ids start at 1), and cast it to the declared schema."""
    from haat.functions.nested import conform

    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties)
    return conform(df, TABLES[name])


class Catalog:
    """The tables of one marketplace, rooted at a folder holding ``<name>.parquet``.

    ``table(name)`` is the table as stored; ``rows(name)`` also collapses the identical
    copies some exports carry (one row per id).  Collapse after filtering: a filter on
    any column commutes with dropping identical copies, and running it first lets the
    Parquet scan skip row groups.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}")
        return read_table(self.spark, name, self.path(name))

    def rows(self, name: str, where=None) -> DataFrame:
        """The table with a filter applied first and identical copies collapsed."""
        df = self.table(name)
        if where is not None:
            df = df.where(where)
        key = COPY_KEYS.get(name)
        return df.dropDuplicates([key]) if key else df

    def at_version(self, root: str, version: str | None = None) -> "Catalog":
        """The same catalog with the changes of a committed version (the latest by default): whole
        new tables replace the old ones, and tables named ``<name>_new`` are appended."""
        from haat.sources.versions import committed_versions, latest_version, read_version

        version = version or latest_version(self.spark, root)
        names = committed_versions(self.spark, root).where(F.col("version") == version).select(F.explode("tables")).toPandas()["col"]
        changed = {n: read_version(self.spark, root, n, version) for n in names if n in TABLES}
        for name in {n.removesuffix("_new") for n in names if n.endswith("_new")} & set(TABLES):
            changed[name] = changed.get(name, self.table(name)).unionByName(read_version(self.spark, root, f"{name}_new", version))
        return self.with_tables(**changed)

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """The same catalog with some tables replaced, e.g. by a job's new versions."""
        merged = dict(self._overrides)
        merged.update(tables)
        return Catalog(self.spark, self.root, merged)
