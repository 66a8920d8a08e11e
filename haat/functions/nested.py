"""Grouping children under a parent as arrays of structs, and JSON text of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(sort_keys: list[Column], value: Column) -> Column:
    """Aggregate expression: the group's ``value`` structs as an array ordered by ``sort_keys``.

    Collects ``struct(k, v)`` pairs, sorts them with ``array_sort`` (struct ordering is
    field by field), then drops the keys.  Use inside ``groupBy(...).agg``."""
    pair = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)], value.alias("v"))
    return F.transform(F.array_sort(F.collect_list(pair)), lambda x: x["v"])


def sort_array_by(arr: Column, key_fields: list[str], descending: bool = False) -> Column:
    """Sort an array of structs by some of its fields (ties by the following fields)."""
    keyed = F.transform(
        arr, lambda x: F.struct(*[x[f].alias(f"k{i}") for i, f in enumerate(key_fields)], x.alias("v"))
    )
    ordered = F.sort_array(keyed, asc=not descending)
    return F.transform(ordered, lambda x: x["v"])


def to_json_keep_nulls(col: Column) -> Column:
    """JSON text of a struct with null fields written as ``null`` rather than dropped."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df``'s columns to the declared output schema, in that order."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def whole_rows(df: DataFrame, ddl: str) -> DataFrame:
    """Like ``conform``, with null for every declared column that ``df`` lacks."""
    from pyspark.sql.types import StructType

    missing = {f.name: F.lit(None) for f in StructType.fromDDL(ddl).fields if f.name not in df.columns}
    return conform(df.withColumns(missing) if missing else df, ddl)
