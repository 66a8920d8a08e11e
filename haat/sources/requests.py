"""The raw request log as typed commands.

Every request body is JSON text.  It is parsed once into a VARIANT
(``try_parse_json``; unparseable text becomes null and is kept verbatim in a corrupt
record column), checked against the declared form of its kind (field order, required
fields and JSON types), and the fields are extracted with declared Spark types.  Nothing
is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haat.functions.nested import conform
from haat.sources.catalog import Catalog


@dataclass(frozen=True)
class Field:
    name: str
    json: str          # number, string, boolean, array, object
    spark: str         # declared Spark type of the extracted value
    required: bool = True
    op: str | None = None  # required only in requests with this ``op``


def _f(name, json, spark, required=True, op=None):
    return Field(name, json, spark, required, op)


# The request forms, fields in form order.  Optional fields are marked False.
FORMS: dict[str, list[Field]] = {
    "cart": [_f("cart_id", "string", "string"), _f("product_id", "number", "bigint"),
             _f("option_id", "number", "bigint", False), _f("action", "string", "string")],
    "send_otp": [_f("mobile", "string", "string")],
    "verify_otp": [_f("mobile", "string", "string"), _f("matched", "boolean", "boolean")],
    "agent_login": [_f("mobile", "string", "string")],
    "place_order": [_f("address_id", "number", "bigint"), _f("delivery_time", "string", "string", False),
                    _f("payment_method", "string", "string", False), _f("items", "array", "variant")],
    "submit_listing": [_f("farmer_name", "string", "string"), _f("farmer_mobile", "string", "string", False),
                       _f("village", "string", "string"), _f("district", "string", "string", False),
                       _f("pickup_time", "string", "string", False), _f("items", "array", "variant")],
    "job_status": [_f("assignment_id", "number", "bigint"), _f("status", "string", "string"),
                   _f("notes", "string", "string", False)],
    "order_status": [_f("order_id", "number", "bigint"), _f("status", "string", "string")],
    "edit_listing": [_f("listing_id", "number", "bigint"), _f("status", "string", "string"),
                     _f("agent_name", "string", "string", False),
                     _f("actual_total", "number", "decimal(10,2)", False)],
    "pay_listing": [_f("listing_id", "number", "bigint"), _f("payment_ref", "string", "string"),
                    _f("paid_amount", "number", "decimal(10,2)")],
    "assign_agent": [_f("agent_id", "number", "bigint"), _f("order_id", "number", "bigint", False),
                     _f("listing_id", "number", "bigint", False), _f("type", "string", "string"),
                     _f("earning_amount", "number", "decimal(8,2)", False)],
    "add_batch": [_f("product_id", "number", "bigint"), _f("source", "string", "string", False),
                  _f("qty_kg", "number", "decimal(10,2)"), _f("cost_per_kg", "number", "decimal(8,2)"),
                  _f("quality_grade", "string", "string", False), _f("location", "string", "string", False)],
    "add_expense": [_f("category", "string", "string", False), _f("amount", "number", "decimal(10,2)"),
                    _f("description", "string", "string"), _f("payment_mode", "string", "string", False),
                    _f("expense_date", "string", "date", False)],
    "edit_profile": [_f("name", "string", "string", False), _f("business_name", "string", "string", False),
                     _f("business_type", "string", "string", False), _f("email", "string", "string", False)],
    "address": [_f("op", "string", "string"), _f("address_id", "number", "bigint", op="delete"),
                _f("label", "string", "string", False), _f("contact_name", "string", "string", op="add"),
                _f("contact_phone", "string", "string", op="add"), _f("address_line1", "string", "string", op="add"),
                _f("city", "string", "string", op="add"), _f("is_default", "boolean", "boolean", False),
                _f("geocode", "object", "variant", False)],
}

# Fields a form may carry beyond its declared ones, extracted when present.
EXTRA_FIELDS: dict[str, list[Field]] = {
    "address": [_f("address_line2", "string", "string", False),
                _f("district", "string", "string", False), _f("state", "string", "string", False),
                _f("pincode", "string", "string", False)],
}

ITEM_FORMS: dict[str, list[Field]] = {
    "place_order": [_f("product_id", "number", "bigint"), _f("quantity_option_id", "number", "bigint"),
                    _f("quantity", "string", "string")],
    "submit_listing": [_f("product_id", "number", "bigint"), _f("product_name", "string", "string"),
                       _f("estimated_qty_kg", "number", "decimal(8,2)"),
                       _f("price_per_kg", "number", "decimal(8,2)"),
                       _f("estimated_amount", "number", "decimal(10,2)", False)],
}


_TYPE_TESTS = {
    "string": lambda s: s == "STRING",
    "boolean": lambda s: s == "BOOLEAN",
    "array": lambda s: s.startswith("ARRAY"),
    "object": lambda s: s.startswith("OBJECT"),
    "number": lambda s: s.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
}


def is_json_type(value: Column, kind: str) -> Column:
    """The VARIANT value exists, is not JSON null and has JSON type ``kind`` (number,
    string, boolean, array or object).  One ``schema_of_variant`` per test keeps the
    expression small for the optimizer and code generator."""
    return F.coalesce(_TYPE_TESTS[kind](F.schema_of_variant(value)), F.lit(False))


def field_value(v: Column, path: str) -> Column:
    return F.try_variant_get(v, f"$.{path}", "variant")


def present(v: Column, f: Field) -> Column:
    """The field exists, is not JSON null, and has the declared JSON type."""
    return is_json_type(field_value(v, f.name), f.json)


def extract(v: Column, f: Field) -> Column:
    ok = present(v, f)
    if f.spark == "variant":
        return F.when(ok, field_value(v, f.name))
    if f.spark == "date":
        return F.when(ok, F.try_variant_get(v, f"$.{f.name}", "string").try_cast("date"))
    return F.when(ok, F.try_variant_get(v, f"$.{f.name}", f.spark))


def request_log(cat: Catalog, kinds: list[str] | None = None) -> DataFrame:
    """The request log once per ``seq`` (transport retries repeat identical rows),
    optionally only some kinds."""
    where = F.col("kind").isin(*kinds) if kinds else None
    return cat.rows("app_requests", where)


def with_body(log: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body, null when unparseable), ``_corrupt_record`` (the raw
    text of a body that is not a JSON object) and ``is_json``."""
    v = F.try_parse_json(F.col("body"))
    parsed = log.withColumn("v", v)
    is_json = F.col("v").isNotNull() & F.schema_of_variant(F.col("v")).startswith("OBJECT")
    return parsed.withColumn("is_json", F.coalesce(is_json, F.lit(False))).withColumn(
        "_corrupt_record", F.when(~F.col("is_json"), F.col("body")))


def _first_missing(fields: list[Field]) -> Column:
    expr = F.lit(None).cast("string")
    for f in reversed([f for f in fields if f.required]):
        missing = ~present(F.col("v"), f)
        if f.op:
            missing &= F.try_variant_get(F.col("v"), "$.op", "string").eqNullSafe(f.op)
        expr = F.when(missing, F.lit(f"missing_field:{f.name}")).otherwise(expr)
    return expr


def validation_error(kind: Column | str) -> Column:
    """``bad_json``, ``missing_field:<name>`` (first missing field in form order) or null.

    With a kind name only that form's checks are built; with a column every form's."""
    if isinstance(kind, str):
        return F.when(~F.col("is_json"), F.lit("bad_json")).otherwise(_first_missing(FORMS[kind]))
    branches = None
    for k, fields in FORMS.items():
        expr = _first_missing(fields)
        branches = (F.when(kind == k, expr) if branches is None else branches.when(kind == k, expr))
    return F.when(~F.col("is_json"), F.lit("bad_json")).otherwise(branches.otherwise(F.lit(None)))


def commands(cat: Catalog, kind: str, log: DataFrame | None = None) -> DataFrame:
    """Requests of one kind with their typed fields, ``valid`` and ``error``.

    Columns: the log columns, ``is_json``, ``valid``, ``error``, ``_corrupt_record``,
    then one column per declared field (null when absent or of another JSON type)."""
    base = log if log is not None else request_log(cat, [kind])
    parsed = with_body(base.where(F.col("kind") == kind))
    parsed = parsed.withColumn("error", validation_error(kind))
    parsed = parsed.withColumn("valid", F.col("error").isNull())
    fields = FORMS[kind] + EXTRA_FIELDS.get(kind, [])
    return parsed.select("*", *[extract(F.col("v"), f).alias(f.name) for f in fields])


def items(cmds: DataFrame, kind: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per element of a command's ``items`` array with its 0-based position, typed
    fields and the columns to ``keep``; commands without items contribute nothing."""
    arr = F.try_variant_get(F.col("items"), "$", "array<variant>")
    exploded = cmds.select(*keep, F.posexplode(arr).alias("position", "__it"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           *[extract(F.col("__it"), f).alias(f.name) for f in ITEM_FORMS[kind]],
                           F.col("__it").alias("item"))


INGEST_REQUESTS = (
    "seq bigint, kind string, ts timestamp, actor_id bigint, valid boolean, error string, item_count int"
)


def ingest_requests(cat: Catalog, log: DataFrame | None = None) -> DataFrame:
    """Every distinct request with its validity and, for orders and listings, item count.

    Bodies are validated where they are read and only the narrow result is shuffled to
    drop transport copies (copies are identical, so validating first changes nothing)."""
    base = log if log is not None else cat.table("app_requests")
    parsed = with_body(base).withColumn("error", validation_error(F.col("kind")))
    arr_len = F.array_size(F.try_variant_get(F.col("v"), "$.items", "array<variant>"))
    out = parsed.select(
        "seq", "kind", "ts", "actor_id", F.col("error").isNull().alias("valid"), "error",
        F.when(F.col("is_json") & F.col("kind").isin("place_order", "submit_listing"), arr_len).alias("item_count"))
    return conform(out.dropDuplicates(["seq"]), INGEST_REQUESTS)


def typed_commands(cat: Catalog, log: DataFrame | None = None) -> dict[str, DataFrame]:
    """Valid commands per kind, each with its declared columns."""
    out = {}
    for kind, fields in FORMS.items():
        cmds = commands(cat, kind, log).where(F.col("valid"))
        names = [f.name for f in fields + EXTRA_FIELDS.get(kind, [])]
        out[kind] = cmds.select("seq", "ts", "received_at", "client", "actor_id",
                                *[F.col(n).cast("string") if n in ("items", "geocode") else F.col(n)
                                  for n in names])
    return out


def typed_command_table(cat: Catalog, log: DataFrame | None = None) -> DataFrame:
    """All valid commands in one table: the log columns, ``kind`` and one struct column
    per kind holding that kind's declared fields (null on other kinds' rows).  Written
    partitioned by ``kind``, each partition is one typed command table, and a batch is
    parsed once instead of once per kind."""
    base = log if log is not None else request_log(cat)
    parsed = with_body(base).withColumn("error", validation_error(F.col("kind"))).where(F.col("error").isNull())
    structs = []
    for kind, fields in FORMS.items():
        fs = fields + EXTRA_FIELDS.get(kind, [])
        value = F.struct(*[(F.to_json(extract(F.col("v"), f)) if f.spark == "variant" else extract(F.col("v"), f))
                           .alias(f.name) for f in fs])
        structs.append(F.when(F.col("kind") == kind, value).alias(kind))
    return parsed.select("seq", "ts", "received_at", "client", "actor_id", "kind", *structs)


def quarantine(cat: Catalog, log: DataFrame | None = None) -> DataFrame:
    """Malformed requests with their reason and the raw body."""
    base = log if log is not None else request_log(cat)
    parsed = with_body(base).withColumn("error", validation_error(F.col("kind")))
    return parsed.where(F.col("error").isNotNull()).select(
        "seq", "ts", "received_at", "client", "kind", "actor_id", "body", "_corrupt_record", "error")


def ingest_to_tables(cat: Catalog, root: str, version: str, log: DataFrame | None = None) -> DataFrame:
    """Ingest the request log as one committed version under ``root``: the per-request
    outcome (``requests``), the valid commands partitioned by kind (``commands``) and the
    malformed requests with their reason (``quarantine``).  Returns the outcomes."""
    from haat.sources.versions import read_version, write_tables

    write_tables(root, version, {"requests": ingest_requests(cat, log),
                                 "commands": typed_command_table(cat, log),
                                 "quarantine": quarantine(cat, log)}, day_columns={})
    return read_version(cat.spark, root, "requests", version)
