"""Farmer listings: admin search, the farmer's own list with nested items, payout
tracking and per-farmer value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.functions.nested import conform, sort_array_by
from haat.functions.text import matches
from haat.functions.time import on_day
from haat.operators.rows import positions, top
from haat.sources.catalog import Catalog

SEARCH_LISTINGS = (
    "id bigint, listing_number string, farmer_name string, registered_mobile string, "
    "district string, status string, estimated_total decimal(10,2), item_count int, "
    "created_at timestamp, position int"
)


def _listings_with_users(cat: Catalog, status=None, district=None, date=None) -> DataFrame:
    lst = cat.table("farmer_listings")
    if status is not None:
        lst = lst.where(F.col("status") == status)
    if date is not None:
        lst = lst.where(on_day("created_at", date))
    if district is not None:
        lst = lst.where(matches("district", district))
    users = cat.table("app_users").select(F.col("id").alias("__uid"), F.col("mobile").alias("registered_mobile"))
    out = lst.join(users, lst["user_id"] == users["__uid"], "inner")
    return out.withColumn("item_count", F.coalesce(F.size("items"), F.lit(0)).cast("int")) \
        .withColumn("item_count", F.greatest("item_count", F.lit(0)))


def search_listings(cat: Catalog, status: str | None = None, district: str | None = None, date=None,
                    limit: int = 200) -> DataFrame:
    """Admin listing search with the farmer's registered mobile and item count, newest first."""
    rows = _listings_with_users(cat, status, district, date)
    page = top(rows, [F.col("created_at").desc(), F.col("id").desc()], limit)
    return conform(page, SEARCH_LISTINGS)


FARMER_PAYOUT_TRACKER = (
    "id bigint, farmer_name string, estimated_total decimal(10,2), actual_display string, "
    "status_display string"
)


def farmer_payout_tracker(cat: Catalog) -> DataFrame:
    """Per listing of a registered farmer: estimate beside actual payout and a display status."""
    rows = _listings_with_users(cat)
    out = rows.select(
        "id", "farmer_name", "estimated_total",
        F.when(F.col("actual_total").isNull(), F.lit("Not collected"))
        .otherwise(F.format_number("actual_total", 2).alias("x")).alias("actual_display"),
        F.when(F.col("payment_status") == "paid", F.lit("Paid")).otherwise(F.col("status")).alias("status_display"),
    )
    out = out.withColumn("actual_display", F.when(F.col("actual_display") == "Not collected", F.col("actual_display"))
                         .otherwise(F.regexp_replace("actual_display", ",", "")))
    return conform(out, FARMER_PAYOUT_TRACKER)


LISTINGS_WITH_ITEMS = (
    "user_id bigint, id bigint, listing_number string, status string, estimated_total decimal(10,2), "
    "actual_total decimal(10,2), items array<struct<name:string,estimatedQty:decimal(8,2),"
    "actualQty:decimal(8,2),pricePerKg:decimal(8,2),estimatedAmt:decimal(10,2),actualAmt:decimal(10,2)>>, "
    "position int"
)


def listings_with_items(cat: Catalog, user_id: int | None = None) -> DataFrame:
    """Each farmer's listings, newest first, with items in the compact form; ``null``
    (not ``[]``) when a listing has no items."""
    lst = cat.table("farmer_listings")
    if user_id is not None:
        lst = lst.where(F.col("user_id") == user_id)
    compact = F.transform(sort_array_by(F.col("items"), ["id"]), lambda i: F.struct(
        i["product_name"].alias("name"), i["estimated_qty_kg"].alias("estimatedQty"),
        i["actual_qty_kg"].alias("actualQty"), i["price_per_kg"].alias("pricePerKg"),
        i["estimated_amount"].alias("estimatedAmt"), i["actual_amount"].alias("actualAmt")))
    out = lst.withColumn("items", F.when(F.size("items") > 0, compact))
    out = positions(out, [F.col("created_at").desc(), F.col("id").desc()], partition=["user_id"],
                    pieces=[F.date_trunc("minute", "created_at")], descending=True)
    return conform(out, LISTINGS_WITH_ITEMS)


FARMER_VALUE = (
    "user_id bigint, name string, listings bigint, collected bigint, paid bigint, "
    "estimated_value decimal(20,2), paid_value decimal(20,2), last_listing_at timestamp"
)


def farmer_value(cat: Catalog) -> DataFrame:
    """Per farmer with listings: offered, collected and paid listings, estimated and paid
    value, last listing time and the registered name."""
    paid = F.col("payment_status") == "paid"
    per_user = cat.table("farmer_listings").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("status").isin("collected", "paid"), 1)).alias("collected"),
        F.count(F.when(paid, 1)).alias("paid"),
        F.sum("estimated_total").alias("estimated_value"),
        F.coalesce(F.sum(F.when(paid, F.coalesce("actual_total", F.lit(0)))), F.lit(0)).alias("paid_value"),
        F.max("created_at").alias("last_listing_at"),
    )
    users = cat.table("app_users").select(F.col("id").alias("__uid"), "name")
    out = per_user.join(users, per_user["user_id"] == users["__uid"], "left")
    return conform(out, FARMER_VALUE)


LISTING_DETAILS = (
    "listing_id bigint, user_id bigint, listing_number string, status string, estimated_total decimal(10,2), "
    "actual_total decimal(10,2), items array<struct<id:bigint,product_id:bigint,product_name:string,"
    "estimated_qty_kg:decimal(8,2),actual_qty_kg:decimal(8,2),price_per_kg:decimal(8,2),"
    "estimated_amount:decimal(10,2),actual_amount:decimal(10,2),quality_grade:string>>"
)


def listing_details(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """For each requested ``(listing_id, user_id)`` pair where the user owns the listing,
    the listing with its full item rows ordered by item id (``[]`` when none).  Pairs
    for someone else's listing return nothing.  Without requests, every listing."""
    owned = cat.table("farmer_listings").withColumnRenamed("id", "listing_id")
    if requests is not None:
        owned = owned.join(requests.select("listing_id", "user_id").distinct(), ["listing_id", "user_id"], "left_semi")
    out = owned.withColumn("items", F.coalesce(sort_array_by(F.col("items"), ["id"]), F.array()))
    return conform(out, LISTING_DETAILS)


FARMER_PAYOUT_AUDIT = (
    "listing_id bigint, user_id bigint, weighed_total decimal(20,2), paid_total decimal(20,2), "
    "difference decimal(21,2), verdict string"
)


def farmer_payout_audit(cat: Catalog) -> DataFrame:
    """Each paid listing's payout beside the value of what was weighed at the agreed prices."""
    total = "decimal(20,2)"
    weighed = F.aggregate(F.coalesce("items", F.array()), F.lit(0).cast(total), lambda sum_, i: (
        sum_ + F.coalesce(F.round(i["actual_qty_kg"] * i["price_per_kg"], 2), F.lit(0))).cast(total))
    paid = cat.table("farmer_listings").where(F.col("payment_status") == "paid").select(
        F.col("id").alias("listing_id"), "user_id", weighed.alias("weighed_total"),
        F.coalesce("actual_total", F.lit(0)).alias("paid_total"),
        F.coalesce(F.exists("items", lambda i: i["actual_qty_kg"].isNotNull()), F.lit(False)).alias("seen"))
    gap = F.col("difference")
    out = paid.withColumn("difference", F.col("paid_total") - F.col("weighed_total")).withColumn(
        "verdict", F.when(~F.col("seen"), "not_weighed").when(gap == 0, "exact").when(gap > 0, "overpaid").otherwise("underpaid"))
    return conform(out, FARMER_PAYOUT_AUDIT)
