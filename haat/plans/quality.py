"""Data quality and table maintenance: declared-rule checks, load counts, document
number audits, key-respecting inserts, reference-aware deletes, snapshots and purges."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haat.functions.nested import conform
from haat.functions.time import day_key, ts_literal, to_instant
from haat.operators.changes import Changes
from haat.operators.numbering import number_text
from haat.operators.rows import positions, time_pieces
from haat.sources.catalog import Catalog
from haat.sources.schemas import COPY_KEYS
from haat.sources.versions import keep, read_version, write_tables

MARKET_TABLES = ["veg_products", "pack_options", "agents", "app_users", "market_orders", "market_order_lines",
                 "farmer_listings", "agent_assignments", "agent_pings", "stock_batches", "expenses", "app_requests"]

TABLE_COUNTS = "table_name string, rows bigint"


def table_counts(cat: Catalog, names: list[str] | None = None) -> DataFrame:
    """Rows per table as stored (copies included): one global count per table, stacked."""
    empty_safe = [cat.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
                  for n in (names or MARKET_TABLES)]
    return conform(reduce(DataFrame.unionByName, empty_safe), TABLE_COUNTS)


# Declared rules of the marketplace schema: required columns, text length limits,
# allowed values, unique keys and references between tables.
REQUIRED: dict[str, list[str]] = {
    "veg_products": ["id", "category_id", "name", "unit", "is_active", "sort_order", "created_at"],
    "pack_options": ["id", "product_id", "label", "quantity_kg", "price", "is_active", "sort_order"],
    "agents": ["id", "name", "mobile", "is_active", "is_available", "rating", "created_at"],
    "app_users": ["id", "mobile", "is_active", "is_verified", "created_at", "updated_at"],
    "market_orders": ["id", "order_number", "user_id", "address_id", "subtotal", "delivery_charge", "total_amount",
                      "payment_method", "payment_status", "status", "created_at", "updated_at"],
    "market_order_lines": ["id", "order_id", "product_id", "quantity_option_id", "product_name", "quantity_label",
                           "quantity_kg", "unit_price", "total_price"],
    "farmer_listings": ["id", "listing_number", "user_id", "farmer_name", "farmer_mobile", "village", "district",
                        "estimated_total", "status", "payment_method", "payment_status", "created_at"],
    "agent_assignments": ["id", "agent_id", "type", "status", "assigned_at", "earning_amount", "earning_paid"],
    "stock_batches": ["id", "product_id", "source", "qty_kg", "cost_per_kg", "total_cost", "received_at",
                      "batch_number", "quality_grade", "is_active"],
    "expenses": ["id", "category", "amount", "description", "payment_mode", "expense_date", "created_at"],
}

MAX_LENGTH: dict[str, dict[str, int]] = {
    "app_users": {"mobile": 15, "name": 120, "business_name": 200, "email": 200},
    "veg_products": {"name": 150, "name_kannada": 300, "image_url": 500},
    "pack_options": {"label": 50},
    "agents": {"name": 120, "mobile": 15, "email": 200, "vehicle_number": 20, "zone": 100},
    "market_orders": {"order_number": 25, "delivery_time": 80, "upi_transaction_id": 200},
    "market_order_lines": {"product_name": 150, "quantity_label": 50},
    "farmer_listings": {"listing_number": 25, "farmer_name": 120, "farmer_mobile": 15, "village": 150,
                        "taluk": 100, "district": 100, "pincode": 10, "pickup_time": 80, "agent_name": 120,
                        "agent_mobile": 15, "farmer_upi_number": 20, "payment_ref": 200},
    "agent_assignments": {"proof_photo_url": 500},
    "stock_batches": {"source_ref": 50, "batch_number": 30, "location": 100},
    "expenses": {"paid_to": 150, "payment_ref": 200, "recorded_by": 100},
}

ALLOWED: dict[str, dict[str, list[str]]] = {
    "app_users": {"business_type": ["hotel", "restaurant", "caterer", "pg", "bakery", "trader", "vendor", "other"]},
    "veg_products": {"unit": ["kg", "crate", "bunch", "piece"]},
    "agents": {"vehicle_type": ["bike", "auto", "mini_truck", "cycle"]},
    "market_orders": {"payment_method": ["cod", "upi"], "payment_status": ["pending", "paid", "failed", "refunded"],
                      "status": ["placed", "confirmed", "processing", "out_for_delivery", "delivered", "cancelled"]},
    "farmer_listings": {"status": ["pending", "agent_assigned", "in_transit", "collected", "paid", "cancelled"],
                        "payment_method": ["upi", "cash"], "payment_status": ["pending", "paid", "failed"]},
    "agent_assignments": {"type": ["delivery", "pickup", "both"],
                          "status": ["assigned", "accepted", "en_route", "arrived", "picked", "delivered", "failed"]},
    "stock_batches": {"source": ["farmer", "apmc", "purchased"], "quality_grade": ["A", "B", "C"]},
    "expenses": {"category": ["transport", "agent_salary", "packaging", "rent", "utilities", "marketing", "fuel",
                              "maintenance", "other"], "payment_mode": ["cash", "upi", "bank"]},
}

UNIQUE: dict[str, list[str]] = {
    "app_users": ["id", "mobile"], "agents": ["id", "mobile"], "veg_products": ["id"], "pack_options": ["id"],
    "market_orders": ["id", "order_number"], "market_order_lines": ["id"],
    "farmer_listings": ["id", "listing_number"], "agent_assignments": ["id"], "stock_batches": ["id"],
    "expenses": ["id"],
}

# (table, column) -> (referenced table, referenced column)
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("pack_options", "product_id"): ("veg_products", "id"),
    ("market_orders", "user_id"): ("app_users", "id"),
    ("market_order_lines", "order_id"): ("market_orders", "id"),
    ("market_order_lines", "product_id"): ("veg_products", "id"),
    ("farmer_listings", "user_id"): ("app_users", "id"),
    ("agent_assignments", "agent_id"): ("agents", "id"),
    ("agent_assignments", "order_id"): ("market_orders", "id"),
    ("stock_batches", "product_id"): ("veg_products", "id"),
}

# Columns of list elements that refer to other tables: (table, list, field) -> table.
NESTED_REFERENCES: dict[tuple[str, str, str], str] = {("stock_batches", "dispatches", "order_id"): "market_orders"}

CONSTRAINT_VIOLATIONS = "table_name string, row_key string, rule string, column_name string, value string"


def _row_rules(t: str) -> list[Column]:
    """Row-local checks of a table as nullable structs (null when the row passes)."""
    def v(cond: Column, rule: str, column: str, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                     value.cast("string").alias("value")))
    checks = [v(F.col(c).isNull(), "not_null", c, F.lit(None)) for c in REQUIRED.get(t, [])]
    checks += [v(F.length(c) > n, "max_length", c, F.length(c)) for c, n in MAX_LENGTH.get(t, {}).items()]
    checks += [v(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), "allowed_values", c, F.col(c))
               for c, allowed in ALLOWED.get(t, {}).items()]
    return checks


# Keys that rows own (unique columns, and the addresses of each user) or refer to.
ADDRESSES = "app_users.addresses"
KEYS = sorted({f"{t}.{c}" for t, columns in UNIQUE.items() for c in columns} | {ADDRESSES})


def _key_uses(cat: Catalog, t: str) -> DataFrame:
    """One row for each key that a row of ``t`` owns or refers to: ``space`` (which of ``KEYS``),
    ``key``, ``owned``, ``stored`` (a hash of the whole row where the table may hold copies of it),
    and for reports the row's id, the column and its value."""
    df = cat.table(t)
    stored = F.xxhash64(*df.columns) if t in COPY_KEYS else F.lit(None).cast("bigint")

    def use(space: str, key: Column, owned: bool, column: str | None, value: Column | None = None) -> Column:
        return F.struct(F.lit(KEYS.index(space)).alias("space"), key.cast("string").alias("key"), F.lit(owned).alias("owned"),
                        (stored if owned else F.lit(None).cast("bigint")).alias("stored"), F.lit(column).cast("string").alias("column_name"),
                        (key if value is None else value).cast("string").alias("value"))

    def address(user: Column, address_id: Column) -> Column:
        return F.concat(F.coalesce(user.cast("string"), F.lit("")), F.lit(":"), F.coalesce(address_id.cast("string"), F.lit("")))

    uses = [F.array(*[use(f"{t}.{c}", F.col(c), True, c) for c in UNIQUE.get(t, [])],
                    *[use(f"{rt}.{rc}", F.col(c), False, c) for (child, c), (rt, rc) in REFERENCES.items() if child == t])]
    for (child, items, c), rt in NESTED_REFERENCES.items():
        if child == t:
            uses.append(F.transform(f"{items}.{c}", partial(lambda space, name, x: use(space, x, False, name), f"{rt}.id", f"{items}.{c}")))
    if t == "app_users":
        uses.append(F.transform(F.filter("addresses.id", lambda x: x.isNotNull()), lambda x: use(ADDRESSES, address(F.col("id"), x), True, None)))
    if t == "market_orders":  # an order's address must be one of its user's addresses
        uses.append(F.array(use(ADDRESSES, address(F.col("user_id"), F.col("address_id")), False, "address_id", F.col("address_id"))))
    found = F.concat(*[F.coalesce(x, F.array().cast("array<struct<space:int,key:string,owned:boolean,stored:bigint,column_name:string,value:string>>"))
                       for x in uses])
    return df.select(F.lit(t).alias("table_name"), F.col("id").cast("string").alias("row_key"), F.explode(found).alias("use")).select(
        "table_name", "row_key", "use.*").where("key is not null")


def constraint_violations(cat: Catalog, tables: list[str] | None = None) -> DataFrame:
    """Every row that breaks a declared rule, one row per (row, rule, column).

    Row-local rules (required, length, allowed values) are evaluated together in one
    pass per table (an array of failed checks, exploded).  Unique keys and references of all
    tables share one grouped pass: a key is at fault if two different rows own it, or if rows
    refer to it and none owns it.  Identical copies of an exported row count once.  A second scan
    names the rows that use the few keys at fault, so whole rows are never shuffled."""
    names = tables or [t for t in MARKET_TABLES if t in REQUIRED]
    parents = [rt for (t, _), (rt, _) in REFERENCES.items() if t in names] + [rt for (t, *_), rt in NESTED_REFERENCES.items() if t in names]
    uses = reduce(DataFrame.unionByName, [_key_uses(cat, t) for t in dict.fromkeys([*names, *parents])])
    keys = uses.groupBy("space", "key").agg(F.count_if("owned").alias("owners"), F.min("stored").alias("low"), F.max("stored").alias("high"))
    at_fault = keep(keys.where("owners = 0 or (owners > 1 and (low is null or low <> high))").select(
        "space", "key", (F.col("owners") > 0).alias("owned")), "keys_at_fault")
    parts = [uses.where(F.col("table_name").isin(names) & F.col("column_name").isNotNull()).join(at_fault, ["space", "key", "owned"], "left_semi").select(
        "table_name", "row_key", F.when(F.col("owned"), "unique").otherwise("reference").alias("rule"), "column_name", "value")]
    for t in names:
        failed = F.filter(F.array(*_row_rules(t)), lambda x: x.isNotNull())
        parts.append(cat.table(t).select(F.lit(t).alias("table_name"), F.col("id").cast("string").alias("row_key"), F.explode(failed).alias("x")).select(
            "table_name", "row_key", "x.rule", "x.column_name", "x.value"))
    return conform(reduce(DataFrame.unionByName, parts), CONSTRAINT_VIOLATIONS).distinct()


DAILY_NUMBERS = "table_name string, row_id bigint, stored_number string, expected_number string, matches boolean"


def daily_numbers(cat: Catalog) -> DataFrame:
    """Recompute every stored day-sequence number (orders, listings, batches) and compare.

    Expected ``n`` is the row's rank within its (table, prefix, UTC day) by time then id,
    numbered second by second and offset by the counts before, so even the busiest day is
    ranked in small pieces."""
    sources = [
        ("market_orders", cat.rows("market_orders").select("id", F.col("order_number").alias("num"),
                                                           F.col("created_at").alias("t")), 4),
        ("farmer_listings", cat.table("farmer_listings").select("id", F.col("listing_number").alias("num"),
                                                                F.col("created_at").alias("t")), 4),
        ("stock_batches", cat.table("stock_batches").select("id", F.col("batch_number").alias("num"),
                                                            F.col("received_at").alias("t")), 3),
    ]
    parts = []
    for name, df, width in sources:
        keyed = df.withColumn("prefix", F.substring_index("num", "-", 1)).withColumn("day", day_key(F.col("t")))
        ranked = positions(keyed, [F.col("t"), F.col("id")], "n", partition=["prefix", "day"],
                           pieces=time_pieces("t"))
        parts.append(ranked.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                   F.col("num").alias("stored_number"),
                                   number_text(F.col("prefix"), F.col("day"), F.col("n"), width).alias("expected_number")))
    out = reduce(DataFrame.unionByName, parts)
    return conform(out.withColumn("matches", F.col("stored_number") == F.col("expected_number")), DAILY_NUMBERS)


INSERT_NEW_KEYS = "table_name string, key string, inserted boolean, reason string"


def insert_new_keys(existing: DataFrame, new: DataFrame, key: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``new`` whose unique ``key`` is unseen in ``existing``; within ``new`` the
    first by ``order`` wins.  Returns ``(rows_to_insert, decisions)`` where decisions
    gives each candidate's fate: ``inserted``, ``exists`` or ``repeated``."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = new.withColumn("__rank", F.row_number().over(w))
    seen = existing.select(F.col(key).alias("__k")).distinct()
    j = ranked.join(seen, ranked[key] == seen["__k"], "left")
    reason = F.when(F.col("__k").isNotNull(), F.lit("exists")).when(F.col("__rank") > 1, F.lit("repeated"))
    decided = j.withColumn("reason", reason)
    rows = decided.where(F.col("reason").isNull()).select(*new.columns)
    return rows, decided.select(F.col(key).cast("string").alias("key"), F.col("reason").isNull().alias("inserted"),
                                "reason", *order)


# Declared reference actions when a parent row is deleted.
ON_DELETE: dict[str, list[tuple[str, str, str]]] = {
    # parent table -> [(child table, child column, action)]
    "app_users": [("market_orders", "user_id", "restrict"), ("farmer_listings", "user_id", "restrict")],
    "market_orders": [("market_order_lines", "order_id", "cascade"), ("agent_assignments", "order_id", "set_null")],
    "veg_products": [("pack_options", "product_id", "cascade"), ("stock_batches", "product_id", "restrict"),
                     ("market_order_lines", "product_id", "restrict")],
    "agents": [("agent_assignments", "agent_id", "restrict")],
    "farmer_listings": [],
    "pack_options": [("market_order_lines", "quantity_option_id", "restrict")],
    "agent_assignments": [],
    "market_order_lines": [],
}

DELETE_WITH_REFERENCES = "table_name string, key bigint, action string, affected bigint"


def delete_with_references(cat: Catalog, table: str, keys: DataFrame) -> Changes:
    """Delete rows of ``table`` by id under the declared reference actions.

    A delete takes the rows that refer to it by ``cascade`` with it, and theirs in turn, however
    deep, and clears ``set_null`` references to any of them.  If a ``restrict`` reference to any of these rows
    exists, the whole delete is refused.  Each row on the way carries the key it goes with, so
    all deletes are followed at once, one join for each declared reference.

    The report has ``table_name, key, action, affected``: ``deleted`` or ``refused`` for each key, and per
    referring table the rows that went with it (``cascade``) or lost it (``set_null``).  Stored copies of a
    row count once.  Keys that no row has are left out."""
    roots = cat.rows(table).select("id").join(keys.select(F.col(keys.columns[0]).cast("bigint").alias("id")).distinct(), "id", "left_semi")
    going, steps, blocked = [(table, keep(roots.select(F.col("id").alias("root"), "id"), "deletes"))], [], []
    for parent, gone in going:  # grows on the way
        named = gone.select("root", F.col("id").alias("__parent"))
        for child, column, action in ON_DELETE.get(parent, []):
            hit = cat.rows(child).select("id", F.col(column).alias("__parent")).join(named, "__parent").select("root", "id").distinct()
            if action == "restrict":
                blocked.append(hit.select("root"))
                continue
            hit = keep(hit, "deletes")
            steps.append((child, column, action, hit))
            if action == "cascade":
                going.append((child, hit))
        for (child, items, column), referred in NESTED_REFERENCES.items():
            if referred == parent:
                blocked.append(cat.table(child).select(F.explode(f"{items}.{column}").alias("__parent")).join(named, "__parent").select("root"))
    refused = keep(reduce(DataFrame.unionByName, blocked, roots.limit(0).withColumnRenamed("id", "root")).distinct(), "refused")

    def line(rows: DataFrame, name: str, action: str) -> DataFrame:
        return rows.groupBy(F.col("root").alias("key")).agg(F.count(F.lit(1)).alias("affected")).select(
            F.lit(name).alias("table_name"), "key", F.lit(action).alias("action"), "affected")

    report = [line(going[0][1].join(refused, "root", "left_anti"), table, "deleted"), line(refused, table, "refused").withColumn("affected", F.lit(0))]
    tables: dict[str, DataFrame] = {}
    for child, column, action, hit in [(table, "id", "cascade", going[0][1]), *steps]:
        allowed = hit.join(refused, "root", "left_anti")
        if hit is not going[0][1]:
            report.append(line(allowed, child, action))
        df, ids = tables.get(child, cat.table(child)), allowed.select(F.col("id").alias("__id")).distinct()
        if action == "cascade":
            tables[child] = df.join(ids, df["id"] == ids["__id"], "left_anti")
        else:
            cleared = F.when(F.col("__id").isNull(), F.col(column))
            tables[child] = df.join(ids, df["id"] == ids["__id"], "left").withColumn(column, cleared).select(*df.columns)
    return Changes(conform(reduce(DataFrame.unionByName, report), DELETE_WITH_REFERENCES), tables)


PURGE_OLD_ROWS = "table_name string, kept bigint, dropped bigint"


def purge_old_rows(cat: Catalog, as_of, days: int = 7) -> tuple[dict[str, DataFrame], DataFrame]:
    """Drop GPS pings and login-code requests strictly older than ``as_of - days``; every
    other row (copies included) is kept.  Returns the kept tables and the counts."""
    cutoff = ts_literal(to_instant(as_of) - dt.timedelta(days=days))
    pings = cat.table("agent_pings")
    reqs = cat.table("app_requests")
    drop_ping = F.col("recorded_at") < cutoff
    drop_req = F.col("kind").isin("send_otp", "verify_otp") & (F.col("ts") < cutoff)
    kept = {"agent_pings": pings.where(~drop_ping), "app_requests": reqs.where(~drop_req)}
    counts = [pings.agg(F.count(F.when(~drop_ping, 1)).alias("kept"), F.count(F.when(drop_ping, 1)).alias("dropped"))
              .select(F.lit("agent_pings").alias("table_name"), "kept", "dropped"),
              reqs.agg(F.count(F.when(~drop_req, 1)).alias("kept"), F.count(F.when(drop_req, 1)).alias("dropped"))
              .select(F.lit("app_requests").alias("table_name"), "kept", "dropped")]
    return kept, conform(reduce(DataFrame.unionByName, counts), PURGE_OLD_ROWS)


def snapshot_tables(cat: Catalog, root: str, version: str, names: list[str] | None = None) -> DataFrame:
    """Write every table under one new version folder (orders, pings and requests split
    by UTC day) and commit the version after the last table; returns rows written."""
    tables = {n: cat.table(n) for n in (names or MARKET_TABLES)}
    write_tables(root, version, tables)
    parts = [read_version(cat.spark, root, n, version).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in tables]
    return conform(reduce(DataFrame.unionByName, parts), TABLE_COUNTS)
