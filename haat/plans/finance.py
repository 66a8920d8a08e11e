"""Profit-and-loss reports and the admin counters.

Each report reads only the columns and dates it needs: range filters are literal
timestamp bounds (pushed into the Parquet scan), orders collapse their exported copies
after filtering, and each table contributes one conditional aggregate (partial sums per
task, a single tiny final step).  Single-row reports are assembled with ``one_row``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haat.functions.nested import conform, nest
from haat.functions.time import dates_between, on_day, on_days, since, to_day, to_instant
from haat.operators.rows import latest_per_key, one_row, positions
from haat.sources.catalog import Catalog

MONEY = "decimal(20,2)"


def sum0(value: Column, when: Column | None = None, dtype: str = MONEY) -> Column:
    """``coalesce(sum(x), 0)``, optionally of the rows where ``when`` holds."""
    v = value if when is None else F.when(when, value)
    return F.coalesce(F.sum(v), F.lit(0)).cast(dtype)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def not_cancelled() -> Column:
    return F.col("status") != "cancelled"


def _counted_orders(cat: Catalog, start, end) -> DataFrame:
    """Non-cancelled orders created on a UTC day in ``[start, end]``, once per id."""
    return cat.rows("market_orders", on_days("created_at", start, end) & not_cancelled()).select(
        "id", "created_at", "total_amount", "payment_method", "status"
    )


def _orders_by_day(cat: Catalog, start, end) -> DataFrame:
    """Per UTC day: counted orders, revenue and its splits.  Reports derive both their
    totals and their daily rows from this one aggregate, so orders are scanned and
    collapsed once per report."""
    o = _counted_orders(cat, start, end)
    amt = F.col("total_amount")
    return o.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        sum0(amt).alias("revenue"),
        sum0(amt, F.col("payment_method") == "cod").alias("cod_revenue"),
        sum0(amt, F.col("payment_method") == "upi").alias("upi_revenue"),
        sum0(amt, F.col("status") == "delivered").alias("collected_revenue"),
    )


def _revenue_totals(by_day: DataFrame) -> DataFrame:
    return by_day.agg(
        sum0(F.col("revenue")).alias("revenue"),
        sum0(F.col("cod_revenue")).alias("cod_revenue"),
        sum0(F.col("upi_revenue")).alias("upi_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_count"),
        sum0(F.col("collected_revenue")).alias("collected_revenue"),
    )


def revenue_summary(cat: Catalog, start, end) -> DataFrame:
    """Revenue of non-cancelled orders created in range, split by payment method
    (whatever the payment status), with the revenue of orders now delivered."""
    return _revenue_totals(_orders_by_day(cat, start, end))


def farmer_payouts(cat: Catalog, start, end) -> DataFrame:
    """Money paid to farmers: listings whose payment is paid with ``paid_at`` in range."""
    paid = cat.table("farmer_listings").where(
        (F.col("payment_status") == "paid") & on_days("paid_at", start, end)
    )
    return paid.agg(sum0(F.col("actual_total")).alias("total_paid"),
                    F.count(F.lit(1)).alias("listings_paid"))


def expense_total(cat: Catalog, start, end) -> DataFrame:
    """Expenses booked (by ``expense_date``) in range, negatives included."""
    e = cat.table("expenses").where(dates_between("expense_date", start, end))
    return e.agg(sum0(F.col("amount")).alias("total"))


def agent_payouts(cat: Catalog, start, end) -> DataFrame:
    """Earnings of jobs delivered in range, with or without an order, paid or not."""
    a = cat.table("agent_assignments").where(
        (F.col("status") == "delivered") & on_days("delivered_at", start, end)
    )
    return a.agg(sum0(F.col("earning_amount")).alias("total"))


def expense_breakdown(cat: Catalog, start, end) -> DataFrame:
    e = cat.table("expenses").where(dates_between("expense_date", start, end))
    return e.groupBy("category").agg(F.sum("amount").cast(MONEY).alias("total"))


def daily_revenue(cat: Catalog, start, end) -> DataFrame:
    """Order count and revenue per UTC day; days without counted orders are absent."""
    return _orders_by_day(cat, start, end).select("date", "orders", "revenue")


FINANCE_SUMMARY = (
    "revenue decimal(20,2), cod_revenue decimal(20,2), upi_revenue decimal(20,2), "
    "order_count bigint, collected_revenue decimal(20,2), farmer_payouts decimal(20,2), "
    "listings_paid bigint, agent_payouts decimal(20,2), total_expenses decimal(20,2), "
    "gross_profit decimal(23,2), "
    "expense_breakdown array<struct<category:string,total:decimal(20,2)>>, "
    "daily_breakdown array<struct<date:date,orders:bigint,revenue:decimal(20,2)>>"
)


def finance_summary(cat: Catalog, start=None, end=None, as_of=None) -> DataFrame:
    """Profit and loss over ``[start, end]`` (UTC days, inclusive) in one row.

    ``gross_profit`` = revenue - farmer payouts - agent payouts - expenses.  Breakdowns
    per expense category and per day are nested arrays.  Without dates the range is
    the 30 days before ``as_of`` through ``as_of``'s day (31 calendar days)."""
    if start is None or end is None:
        anchor = to_instant(as_of)
        start = start or (anchor - dt.timedelta(days=30)).date()
        end = end or anchor.date()
    days = _orders_by_day(cat, start, end)
    rev = _revenue_totals(days)
    farm = farmer_payouts(cat, start, end).select(
        F.col("total_paid").alias("farmer_payouts"), "listings_paid")
    agent = agent_payouts(cat, start, end).select(F.col("total").alias("agent_payouts"))
    exp = expense_total(cat, start, end).select(F.col("total").alias("total_expenses"))
    by_cat = expense_breakdown(cat, start, end).agg(
        F.coalesce(nest([F.col("category")], F.struct("category", "total")),
                   F.array()).alias("expense_breakdown"))
    by_day = days.agg(
        F.coalesce(nest([F.col("date")], F.struct("date", "orders", "revenue")),
                   F.array()).alias("daily_breakdown"))
    row = one_row([rev, farm, agent, exp, by_cat, by_day])
    row = row.withColumn(
        "gross_profit",
        F.col("revenue") - F.col("farmer_payouts") - F.col("agent_payouts") - F.col("total_expenses"),
    )
    return conform(row, FINANCE_SUMMARY)


FINANCE_TODAY = (
    "today_orders bigint, today_revenue decimal(20,2), delivered bigint, "
    "delivered_revenue decimal(20,2), cod_collected decimal(20,2), upi_received decimal(20,2), "
    "farmer_paid decimal(20,2), agent_paid decimal(20,2), expenses decimal(20,2), "
    "net_today decimal(23,2), farmer_listings bigint, active_agents bigint, inventory_kg decimal(20,2)"
)


def finance_today(cat: Catalog, as_of) -> DataFrame:
    """Thirteen measures of the UTC day of ``as_of``, one conditional aggregate per table."""
    today = to_instant(as_of).date()
    amt = F.col("total_amount")
    orders = cat.rows("market_orders", on_day("created_at", today)).agg(
        count_if(not_cancelled()).alias("today_orders"),
        sum0(amt, not_cancelled()).alias("today_revenue"),
        count_if(F.col("status") == "delivered").alias("delivered"),
        sum0(amt, F.col("status") == "delivered").alias("delivered_revenue"),
        sum0(amt, (F.col("payment_status") == "paid") & (F.col("payment_method") == "cod")).alias("cod_collected"),
        sum0(amt, (F.col("payment_status") == "paid") & (F.col("payment_method") == "upi")).alias("upi_received"),
    )
    paid_today, created_today = on_day("paid_at", today), on_day("created_at", today)
    listings = cat.table("farmer_listings").where(paid_today | created_today).agg(
        sum0(F.col("actual_total"), paid_today).alias("farmer_paid"),
        count_if(created_today).alias("farmer_listings"),
    )
    agents_paid = cat.table("agent_assignments").where(
        (F.col("status") == "delivered") & on_day("delivered_at", today)
    ).agg(sum0(F.col("earning_amount")).alias("agent_paid"))
    expenses = cat.table("expenses").where(dates_between("expense_date", today, today)).agg(
        sum0(F.col("amount")).alias("expenses"))
    available = cat.table("agents").agg(count_if(F.col("is_available")).alias("active_agents"))
    fresh = cat.table("stock_batches").where(
        F.col("is_active") & since("received_at", as_of, hours=24)
    ).agg(sum0(F.col("qty_kg")).alias("inventory_kg"))
    row = one_row([orders, listings, agents_paid, expenses, available, fresh]).withColumn(
        "net_today",
        F.col("today_revenue") - F.col("farmer_paid") - F.col("agent_paid") - F.col("expenses"),
    )
    return conform(row, FINANCE_TODAY)


ADMIN_DASHBOARD = (
    "today_orders bigint, today_revenue decimal(20,2), today_delivered bigint, new_users bigint, "
    "pending_orders bigint, pending_listings bigint"
)


def admin_dashboard(cat: Catalog, as_of) -> DataFrame:
    """Today's orders, revenue, deliveries and new users; all pending orders and listings."""
    today = to_instant(as_of).date()
    created_today = on_day("created_at", today)
    pending = F.col("status").isin("placed", "confirmed")
    orders = cat.rows("market_orders", created_today | pending).agg(
        count_if(created_today & not_cancelled()).alias("today_orders"),
        sum0(F.col("total_amount"), created_today & not_cancelled()).alias("today_revenue"),
        count_if(created_today & (F.col("status") == "delivered")).alias("today_delivered"),
        count_if(pending).alias("pending_orders"),
    )
    users = cat.table("app_users").where(created_today).agg(F.count(F.lit(1)).alias("new_users"))
    listings = cat.table("farmer_listings").where(F.col("status") == "pending").agg(
        F.count(F.lit(1)).alias("pending_listings"))
    return conform(one_row([orders, users, listings]), ADMIN_DASHBOARD)


DAILY_FINANCE = (
    "summary_date date, total_orders bigint, order_revenue decimal(20,2), "
    "farmer_payouts decimal(20,2), agent_payouts decimal(20,2), total_expenses decimal(20,2), "
    "gross_profit decimal(23,2), net_profit decimal(23,2), cod_collected decimal(20,2), "
    "upi_received decimal(20,2), farmer_listings bigint"
)


def daily_finance(cat: Catalog, start, end) -> DataFrame:
    """The day-dated finance measures for every UTC day in range with any activity: a
    day appears when some row counts toward one of its measures (a cancelled, unpaid
    order counts toward none)."""
    jobs = cat.table("agent_assignments")
    return conform(_daily_measures(
        cat.rows("market_orders", _on_finance_days(start, end)), cat.table("farmer_listings"), jobs,
        cat.table("expenses"), start, end, []), DAILY_FINANCE)


def _on_finance_days(start, end) -> Column:
    paid = (F.col("payment_status") == "paid") & F.col("payment_method").isin("cod", "upi")
    return on_days("created_at", start, end) & (not_cancelled() | paid)


def _daily_measures(orders: DataFrame, listings: DataFrame, jobs: DataFrame, expenses: DataFrame, start, end,
                    by: list[str]) -> DataFrame:
    """Finance measures per UTC day and the columns ``by``, which every table has.

    Each table is reduced to partial measures (one grouped aggregate per table), the small
    results are stacked, and a final grouping adds them."""
    zero = F.lit(0).cast(MONEY)
    amt = F.col("total_amount")

    def per_day(df: DataFrame, day: Column, *measures: Column) -> DataFrame:
        return df.groupBy(day.alias("summary_date"), *by).agg(*measures)

    parts = [
        per_day(orders, F.to_date("created_at"),
                count_if(not_cancelled()).alias("total_orders"),
                sum0(amt, not_cancelled()).alias("order_revenue"),
                sum0(amt, (F.col("payment_status") == "paid") & (F.col("payment_method") == "cod")).alias("cod_collected"),
                sum0(amt, (F.col("payment_status") == "paid") & (F.col("payment_method") == "upi")).alias("upi_received")),
        per_day(listings.where(on_days("paid_at", start, end)), F.to_date("paid_at"),
                sum0(F.col("actual_total")).alias("farmer_payouts")),
        per_day(listings.where(on_days("created_at", start, end)), F.to_date("created_at"),
                F.count(F.lit(1)).alias("farmer_listings")),
        per_day(jobs.where((F.col("status") == "delivered") & on_days("delivered_at", start, end)), F.to_date("delivered_at"),
                sum0(F.col("earning_amount")).alias("agent_payouts")),
        per_day(expenses.where(dates_between("expense_date", start, end)), F.col("expense_date"),
                sum0(F.col("amount")).alias("total_expenses")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    money = ["order_revenue", "farmer_payouts", "agent_payouts", "total_expenses", "cod_collected", "upi_received"]
    counts = ["total_orders", "farmer_listings"]
    day = stacked.groupBy("summary_date", *by).agg(
        *[F.coalesce(F.sum(c), zero).cast(MONEY).alias(c) for c in money],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    profit = (F.col("order_revenue") - F.col("farmer_payouts") - F.col("agent_payouts")
              - F.col("total_expenses"))
    return day.withColumn("gross_profit", profit).withColumn("net_profit", profit)


REFRESH_DAILY_FINANCE = DAILY_FINANCE + ", net_profit_before decimal(23,2)"


def refresh_daily_finance(stored: DataFrame, before: Catalog, after: Catalog, start, end) -> DataFrame:
    """The days of the ``stored`` daily finance table that change, with their new measures.

    ``before`` and ``after`` hold only the rows that changed, as they were and as they are.  All
    measures are sums, so taking off what these rows gave and adding what they give now brings a day up to
    date without reading its other rows, however long ago it was.  A day that loses all activity has
    zeros."""
    measures = [f.name for f in stored.schema.fields if f.name != "summary_date"]
    signed = daily_finance(after, start, end).unionByName(
        daily_finance(before, start, end).select("summary_date", *[(-F.col(c)).alias(c) for c in measures]))
    change = signed.groupBy("summary_date").agg(*[F.sum(c).alias(f"__{c}") for c in measures]).where(
        reduce(Column.__or__, [F.col(f"__{c}") != 0 for c in measures]))
    days = change.join(stored, "summary_date", "left").fillna(0, measures)
    return conform(days.select("summary_date", *[(F.col(c) + F.col(f"__{c}")).alias(c) for c in measures],
                               F.col("net_profit").alias("net_profit_before")), REFRESH_DAILY_FINANCE)


DAILY_FINANCE_BY_ZONE = DAILY_FINANCE.replace("summary_date date,", "summary_date date, zone string,")


def daily_finance_by_zone(cat: Catalog, start, end) -> DataFrame:
    """The daily finance measures split by hub zone.

    A job counts in its agent's zone; an order or a listing in that of the agent on its
    latest job.  Whatever has no such agent, and every expense, counts where the zone is
    null, so a day's zones add up to the day."""
    zones = cat.table("agents").select(F.col("id").alias("agent_id"), "zone")
    jobs = cat.table("agent_assignments")

    def placed(df: DataFrame, ref: str) -> DataFrame:
        last = latest_per_key(jobs.where(F.col(ref).isNotNull()), [ref], ["assigned_at", "id"], ["agent_id"])
        return df.join(last.join(zones, "agent_id").select(F.col(ref).alias("id"), "zone"), "id", "left")

    measures = _daily_measures(
        placed(cat.rows("market_orders", _on_finance_days(start, end)), "order_id"),
        placed(cat.table("farmer_listings"), "listing_id"), jobs.join(zones, "agent_id", "left"),
        cat.table("expenses").withColumn("zone", F.lit(None).cast("string")), start, end, ["zone"])
    return conform(measures, DAILY_FINANCE_BY_ZONE)


EXPENSE_LEDGER = (
    "id bigint, category string, amount decimal(10,2), description string, paid_to string, "
    "payment_mode string, expense_date date, recorded_by string, position int"
)


def expense_ledger(cat: Catalog, start=None, end=None, as_of=None) -> DataFrame:
    """Expenses with ``expense_date`` in range, newest first; a missing start means 7 days
    before the end, a missing end means the day of ``as_of``."""
    end_day = to_day(end) if end is not None else to_instant(as_of).date()
    start_day = to_day(start) if start is not None else end_day - dt.timedelta(days=7)
    e = cat.table("expenses").where(dates_between("expense_date", start_day, end_day))
    ranked = positions(e, [F.col("expense_date").desc(), F.col("id").desc()],
                       pieces=[F.col("expense_date"), F.floor(F.col("id") / 100_000)], descending=True)
    return conform(ranked, EXPENSE_LEDGER)
