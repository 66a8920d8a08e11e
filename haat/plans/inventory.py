"""Stock balances, received batches and product flows (ordered, offered, collected,
received), plus a simple demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haat.functions.nested import conform
from haat.operators.rows import positions, time_pieces
from haat.sources.catalog import Catalog

CURRENT_STOCK = (
    "product_id bigint, name string, available_kg decimal(20,2), stock_value decimal(30,4), position int"
)


def current_stock(cat: Catalog) -> DataFrame:
    """Per product: kg of active batches less every dispatch (from active or inactive
    batches, so it can go negative) and the value of active batches (dispatches ignored).

    Batches and their nested dispatches are reduced per product in one grouped aggregate
    (dispatch kg summed inside each batch row first), then joined to the catalog."""
    batches = cat.table("stock_batches").select(
        "product_id", "is_active", "qty_kg", "cost_per_kg",
        F.aggregate("dispatches", F.lit(0).cast("decimal(20,2)"),
                    lambda acc, d: (acc + F.coalesce(d["qty_kg"], F.lit(0))).cast("decimal(20,2)")).alias("dispatched"))
    per_product = batches.groupBy("product_id").agg(
        F.sum(F.when(F.col("is_active"), F.col("qty_kg")).otherwise(F.lit(0))).alias("active_kg"),
        F.sum("dispatched").alias("dispatched_kg"),
        F.sum(F.when(F.col("is_active"), F.col("qty_kg") * F.col("cost_per_kg"))).alias("value"),
    )
    prods = cat.table("veg_products").select(F.col("id").alias("product_id"), "name")
    out = prods.join(per_product, "product_id", "left").select(
        "product_id", "name",
        (F.coalesce("active_kg", F.lit(0)) - F.coalesce("dispatched_kg", F.lit(0))).alias("available_kg"),
        F.coalesce("value", F.lit(0)).alias("stock_value"),
    )
    out = positions(out, [F.col("available_kg").desc(), F.col("product_id").asc()])
    return conform(out, CURRENT_STOCK)


LOW_STOCK = "product_id bigint, name string, available_kg decimal(20,2), is_low boolean"


def low_stock(cat: Catalog, threshold: float = 20) -> DataFrame:
    """Products with non-negative computed stock, flagged when below ``threshold`` kg."""
    stock = current_stock(cat).where(F.col("available_kg") >= 0)
    return conform(stock.withColumn("is_low", F.col("available_kg") < F.lit(threshold)), LOW_STOCK)


INVENTORY_BATCHES = (
    "id bigint, product_id bigint, product_name string, name_kannada string, batch_number string, "
    "source string, qty_kg decimal(10,2), cost_per_kg decimal(8,2), total_cost decimal(10,2), "
    "quality_grade string, location string, received_at timestamp, position int"
)


def inventory_batches(cat: Catalog) -> DataFrame:
    """Active batches of known products with product names, latest received first."""
    batches = cat.table("stock_batches").where(F.col("is_active"))
    prods = cat.table("veg_products").select(
        F.col("id").alias("__pid"), F.col("name").alias("product_name"), "name_kannada")
    out = batches.join(prods, batches["product_id"] == prods["__pid"], "inner")
    out = positions(out, [F.col("received_at").desc(), F.col("id").desc()],
                    pieces=time_pieces("received_at"), descending=True)
    return conform(out, INVENTORY_BATCHES)


SUPPLY_DEMAND = (
    "product_id bigint, day date, ordered_kg decimal(20,2), offered_kg decimal(20,2), "
    "collected_kg decimal(20,2), received_kg decimal(20,2)"
)


def ordered_kg_by_day(cat: Catalog) -> DataFrame:
    """kg ordered per (product, UTC day) over non-cancelled orders (lines once per id).

    Lines are reduced to (order, product) partial sums before meeting the orders, so the
    join carries one row per order and product rather than every raw line."""
    orders = cat.rows("market_orders", F.col("status") != "cancelled").select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("day"))
    lines = cat.rows("market_order_lines").groupBy("order_id", "product_id").agg(
        F.sum("quantity_kg").alias("kg"))
    return lines.join(orders, "order_id").groupBy("product_id", "day").agg(
        F.sum("kg").alias("ordered_kg"))


def supply_demand_by_product(cat: Catalog) -> DataFrame:
    """Per product and UTC day: kg ordered, offered by farmers (listings not cancelled),
    collected (by ``collected_at``) and received into stock.  Four per-day partial
    aggregates are stacked and added in one final ``groupBy``."""
    ordered = ordered_kg_by_day(cat)
    listings = cat.table("farmer_listings").select(
        "status", "created_at", "collected_at", F.explode("items").alias("it"))
    offered = listings.where(F.col("status") != "cancelled").groupBy(
        F.col("it.product_id").alias("product_id"), F.to_date("created_at").alias("day")
    ).agg(F.sum("it.estimated_qty_kg").alias("offered_kg"))
    collected = listings.where(F.col("collected_at").isNotNull()).groupBy(
        F.col("it.product_id").alias("product_id"), F.to_date("collected_at").alias("day")
    ).agg(F.sum(F.coalesce("it.actual_qty_kg", F.lit(0))).alias("collected_kg"))
    received = cat.table("stock_batches").groupBy(
        "product_id", F.to_date("received_at").alias("day")).agg(F.sum("qty_kg").alias("received_kg"))
    measures = ["ordered_kg", "offered_kg", "collected_kg", "received_kg"]
    stacked = ordered.unionByName(offered, allowMissingColumns=True) \
        .unionByName(collected, allowMissingColumns=True).unionByName(received, allowMissingColumns=True)
    out = stacked.groupBy("product_id", "day").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(20,2)").alias(m) for m in measures])
    out = out.where(" OR ".join(f"{m} != 0" for m in measures))
    return conform(out, SUPPLY_DEMAND)


DEMAND_FORECAST = (
    "product_id bigint, name string, forecast_start date, forecast_kg decimal(20,2), "
    "recent_daily_kg decimal(20,4), prior_daily_kg decimal(20,4), trend double, history_days int"
)


def demand_forecast(cat: Catalog, as_of=None, window_days: int = 28) -> DataFrame:
    """Next week's ordered kg per product from the daily order history.

    A damped-trend moving average: the mean daily kg of the last ``window_days/2`` days,
    scaled by the ratio to the half-window before it (clipped to 0.5..2), times seven.
    Days without orders count as zero.  The history ends at ``as_of``'s day (default:
    the latest order day)."""
    daily = ordered_kg_by_day(cat)
    if as_of is None:
        end = daily.agg(F.max("day")).scalar()
    else:
        end = F.lit(dt.date.fromisoformat(str(as_of)[:10]))
    half = window_days // 2
    age = F.datediff(end, F.col("day"))
    recent = F.sum(F.when((age >= 0) & (age < half), F.col("ordered_kg")).otherwise(0)) / F.lit(half)
    prior = F.sum(F.when((age >= half) & (age < 2 * half), F.col("ordered_kg")).otherwise(0)) / F.lit(half)
    per_product = daily.groupBy("product_id").agg(
        recent.alias("recent_daily_kg"), prior.alias("prior_daily_kg"),
        F.countDistinct(F.when((age >= 0) & (age < 2 * half), F.col("day"))).alias("history_days"))
    trend = F.when(F.col("prior_daily_kg") > 0,
                   F.least(F.lit(2.0), F.greatest(F.lit(0.5),
                           (F.col("recent_daily_kg") / F.col("prior_daily_kg")).cast("double"))))\
        .otherwise(F.lit(1.0))
    prods = cat.table("veg_products").select(F.col("id").alias("product_id"), "name")
    out = prods.join(per_product, "product_id", "left").select(
        "product_id", "name", F.date_add(end, 1).alias("forecast_start"),
        F.coalesce("recent_daily_kg", F.lit(0)).alias("recent_daily_kg"),
        F.coalesce("prior_daily_kg", F.lit(0)).alias("prior_daily_kg"),
        F.coalesce("history_days", F.lit(0)).alias("history_days"),
    ).withColumn("trend", trend)
    out = out.withColumn("forecast_kg", F.col("recent_daily_kg") * F.col("trend") * F.lit(7))
    return conform(out, DEMAND_FORECAST)


PRODUCT_MARGIN = (
    "product_id bigint, month date, name string, sold_kg decimal(20,2), revenue decimal(20,2), "
    "cost_per_kg double, margin double, margin_share double"
)


def product_margin(cat: Catalog) -> DataFrame:
    """Per product and month with sales: kilograms, revenue and the margin over the average
    cost of all stock received up to the end of that month.

    Sales and receipts are reduced per product and month first; the running totals then go
    over one row per month."""
    orders = cat.rows("market_orders", F.col("status") != "cancelled").select(
        F.col("id").alias("order_id"), F.to_date(F.date_trunc("month", "created_at")).alias("month"))
    sold = cat.rows("market_order_lines").join(orders, "order_id").groupBy("product_id", "month").agg(
        F.sum("quantity_kg").alias("sold_kg"), F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    received = cat.table("stock_batches").groupBy(
        "product_id", F.to_date(F.date_trunc("month", "received_at")).alias("month")).agg(
        F.sum("total_cost").alias("cost"), F.sum("qty_kg").alias("kg"))
    months = sold.unionByName(received, allowMissingColumns=True).groupBy("product_id", "month").agg(
        *[F.max(c).alias(c) for c in ("sold_kg", "revenue", "lines", "cost", "kg")])
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kg = F.sum("kg").over(so_far).cast("double")
    out = months.withColumn("cost_per_kg", F.when(kg != 0, F.sum("cost").over(so_far).cast("double") / kg)).where("lines > 0")
    names = cat.table("veg_products").select(F.col("id").alias("product_id"), "name")
    out = out.join(names, "product_id", "left").withColumn(
        "margin", F.col("revenue").cast("double") - F.col("sold_kg").cast("double") * F.col("cost_per_kg")).withColumn(
        "margin_share", F.when(F.col("revenue") != 0, F.col("margin") / F.col("revenue").cast("double")))
    return conform(out, PRODUCT_MARGIN)
