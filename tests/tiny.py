"""Small hand-built marketplace tables for tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from haat.sources.catalog import Catalog
from haat.sources.schemas import TABLES, schema_of


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def D(x) -> Decimal:
    return Decimal(str(x))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def catalog(spark: SparkSession, **tables: list[dict]) -> Catalog:
    """A catalog whose every table is the given rows (empty when not given)."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in TABLES}
    return Catalog(spark, "/nonexistent", frames)


def request(seq: int, kind: str, body, when: str, actor: int = 1, client: str = "c1",
            received: str | None = None) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {"seq": seq, "ts": ts(when), "received_at": ts(received or when), "client": client, "kind": kind,
            "actor_id": actor, "body": text}
