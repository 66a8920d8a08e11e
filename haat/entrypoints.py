"""Ready-to-run jobs: each takes ``(spark, root)`` where ``root`` is the folder holding
the marketplace tables (``<root>/<table>.parquet``), applies the job's standard
parameters and returns its result DataFrame.

Reports are parameterised the way the hub runs them: money reports cover January 2024,
"today" reports are as of the last second of 2024-01-31 (UTC).  Jobs that persist
tables or stream state write under a fresh folder inside the session's shared
``spark.checkpoint.dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from haat.plans import (accounts, agents, customers, finance, hub, inventory, jobs, listing_changes, listings,
                        logins, orders, ordering, products, quality, replay)
from haat.functions.nested import conform
from haat.operators.changes import Changes
from haat.session import work_dir
from haat.sources import requests as rq
from haat.sources.catalog import Catalog
from haat.sources.versions import keep, read_version, write_tables

MONTH_START, MONTH_END = "2024-01-01", "2024-01-31"
AS_OF = "2024-01-31 23:59:59"
SPAN_START = "2023-11-03"


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _commit(spark: SparkSession, job: str, changes: Changes) -> DataFrame:
    """Write a job's changed tables, new rows and refused requests as one version; return its report."""
    changes.write(work_dir(spark, job), MONTH_END)
    return changes.result


# Finance
def finance_summary(spark, root): return finance.finance_summary(_cat(spark, root), MONTH_START, MONTH_END)
def revenue_summary(spark, root): return finance.revenue_summary(_cat(spark, root), MONTH_START, MONTH_END)
def farmer_payouts(spark, root): return finance.farmer_payouts(_cat(spark, root), MONTH_START, MONTH_END)
def expense_total(spark, root): return finance.expense_total(_cat(spark, root), MONTH_START, MONTH_END)
def agent_payouts(spark, root): return finance.agent_payouts(_cat(spark, root), MONTH_START, MONTH_END)
def expense_breakdown(spark, root): return finance.expense_breakdown(_cat(spark, root), MONTH_START, MONTH_END)
def daily_revenue(spark, root): return finance.daily_revenue(_cat(spark, root), MONTH_START, MONTH_END)
def finance_today(spark, root): return finance.finance_today(_cat(spark, root), AS_OF)
def admin_dashboard(spark, root): return finance.admin_dashboard(_cat(spark, root), AS_OF)
def expense_ledger(spark, root): return finance.expense_ledger(_cat(spark, root), None, MONTH_END)
def record_expenses(spark, root): return _commit(spark, "record_expenses", hub.record_expenses(_cat(spark, root)))


def daily_finance_snapshot(spark, root):
    """Persist the per-day finance rows as a new dated version (partitioned by day)."""
    rows = finance.daily_finance(_cat(spark, root), SPAN_START, MONTH_END)
    out = work_dir(spark, "daily_finance")
    write_tables(out, MONTH_END, {"daily_finance": rows}, {"daily_finance": "summary_date"})
    return conform(read_version(spark, out, "daily_finance").drop("day"), finance.DAILY_FINANCE)


def refresh_daily_finance(spark, root):
    """Replay the request log, then write the daily finance table anew with only the changed days
    recomputed; return these."""
    cat, out = _cat(spark, root), work_dir(spark, "daily_finance")
    write_tables(out, "stored", {"daily_finance": finance.daily_finance(cat, SPAN_START, MONTH_END)})
    replay.replay_requests(cat).write(out, "replayed")
    stored = read_version(spark, out, "daily_finance", "stored")
    days = keep(finance.refresh_daily_finance(stored, *replay.changed_rows(cat, out, "replayed"), SPAN_START, MONTH_END), "changed_days")
    table = stored.join(days, "summary_date", "left_anti").unionByName(days.drop("net_profit_before"))
    write_tables(out, "updated", {"daily_finance": table}, {"daily_finance": "summary_date"})
    return days


def daily_finance_by_zone(spark, root): return finance.daily_finance_by_zone(_cat(spark, root), SPAN_START, MONTH_END)


# Agents and jobs
def agent_jobs(spark, root): return agents.agent_jobs(_cat(spark, root))
def agent_earnings(spark, root): return agents.agent_earnings(_cat(spark, root), "week", AS_OF)
def agent_leaderboard(spark, root): return agents.agent_leaderboard(_cat(spark, root), AS_OF)
def agent_dashboard(spark, root): return agents.agent_dashboard(_cat(spark, root), AS_OF)
def latest_locations(spark, root): return agents.latest_locations(_cat(spark, root).table("agent_pings"))
def agent_daily_track(spark, root): return agents.agent_daily_track(_cat(spark, root).table("agent_pings"))
def assign_agents(spark, root): return _commit(spark, "assign_agents", jobs.assign_agents(_cat(spark, root)))
def apply_job_events(spark, root): return _commit(spark, "apply_job_events", jobs.apply_job_events(_cat(spark, root)))
def settle_deliveries(spark, root): return _commit(spark, "settle_deliveries", jobs.settle_deliveries(_cat(spark, root)))
def settle_pickups(spark, root): return _commit(spark, "settle_pickups", jobs.settle_pickups(_cat(spark, root)))
def match_agents(spark, root): return _commit(spark, "match_agents", jobs.match_agents(_cat(spark, root)))

def agent_payout_ledger(spark, root): return agents.agent_payout_ledger(_cat(spark, root))
def replace_rows(spark, root): return _commit(spark, "correct_mobiles", agents.correct_mobiles(_cat(spark, root)))


# Listings
def submit_listings(spark, root): return _commit(spark, "submit_listings", listing_changes.submit_listings(_cat(spark, root)))
def search_listings(spark, root): return listings.search_listings(_cat(spark, root), status="paid", district="hul")
def listings_with_items(spark, root): return listings.listings_with_items(_cat(spark, root))
def farmer_payout_tracker(spark, root): return listings.farmer_payout_tracker(_cat(spark, root))
def update_listings(spark, root): return _commit(spark, "update_listings", listing_changes.update_listings(_cat(spark, root)))
def pay_listings(spark, root): return _commit(spark, "pay_listings", listing_changes.pay_listings(_cat(spark, root)))
def farmer_payout_audit(spark, root): return listings.farmer_payout_audit(_cat(spark, root))
def listing_details(spark, root): return listings.listing_details(_cat(spark, root))
def farmer_value(spark, root): return listings.farmer_value(_cat(spark, root))


# Orders and customers
def place_orders(spark, root): return _commit(spark, "place_orders", ordering.place_orders(_cat(spark, root)))
def price_order_lines(spark, root): return ordering.price_order_lines(_cat(spark, root))
def search_orders(spark, root): return orders.search_orders(_cat(spark, root), status="delivered", city="hul")
def order_details(spark, root): return orders.order_details(_cat(spark, root))
def customer_orders(spark, root): return orders.customer_orders(_cat(spark, root))
def apply_order_status(spark, root): return _commit(spark, "apply_order_status", ordering.apply_order_status(_cat(spark, root)))
def customer_value(spark, root): return orders.customer_value(_cat(spark, root), None, 100)
def notification_text(spark, root): return orders.notification_text(_cat(spark, root))
def notification_feed(spark, root): return orders.notification_feed(_cat(spark, root))
def buyer_retention(spark, root): return orders.buyer_retention(_cat(spark, root))
def status_labels(spark, root): return orders.status_labels(_cat(spark, root))
def format_inr(spark, root): return orders.format_inr(_cat(spark, root))
def approx_daily_buyers(spark, root): return orders.approx_daily_buyers(_cat(spark, root))
def order_value_quantiles(spark, root): return orders.order_value_quantiles(_cat(spark, root))


def admin_notifications(spark, root):
    """Write every notice as a table and return it."""
    out = work_dir(spark, "notifications")
    write_tables(out, MONTH_END, {"notifications": orders.admin_notifications(_cat(spark, root))})
    return read_version(spark, out, "notifications", MONTH_END)


def export_order_documents(spark, root):
    return orders.export_order_documents(_cat(spark, root), os.path.join(work_dir(spark, "order_documents"), "json"))


def preferred_address(spark, root): return customers.preferred_address(_cat(spark, root))
def address_book(spark, root): return customers.address_book(_cat(spark, root))
def user_profiles(spark, root): return customers.user_profiles(_cat(spark, root))
def contact_cleanup(spark, root): return customers.contact_cleanup(_cat(spark, root))
def update_profiles(spark, root): return _commit(spark, "update_profiles", accounts.update_profiles(_cat(spark, root)))
def apply_address_changes(spark, root): return _commit(spark, "apply_address_changes", accounts.apply_address_changes(_cat(spark, root)))
def upsert_users_from_logins(spark, root): return _commit(spark, "upsert_users_from_logins", accounts.upsert_users_from_logins(_cat(spark, root)))
def normalize_mobiles(spark, root): return accounts.normalize_mobiles(_cat(spark, root))
def address_from_geocode(spark, root): return accounts.address_from_geocode(_cat(spark, root))


# Catalog, carts and stock
def product_catalog(spark, root): return products.product_catalog(_cat(spark, root))
def active_categories(spark, root): return products.active_categories(_cat(spark, root))
def search_products(spark, root): return products.search_products(_cat(spark, root), "tom", 0)
def product_tags(spark, root): return products.product_tags(_cat(spark, root))
def cart_state(spark, root): return ordering.cart_state(_cat(spark, root))
def cart_totals(spark, root): return ordering.cart_totals(_cat(spark, root))
def current_stock(spark, root): return inventory.current_stock(_cat(spark, root))
def low_stock(spark, root): return inventory.low_stock(_cat(spark, root), 20)
def inventory_batches(spark, root): return inventory.inventory_batches(_cat(spark, root))
def receive_inventory(spark, root): return _commit(spark, "receive_inventory", hub.receive_inventory(_cat(spark, root)))
def supply_demand_by_product(spark, root): return inventory.supply_demand_by_product(_cat(spark, root))
def product_margin(spark, root): return inventory.product_margin(_cat(spark, root))
def demand_forecast(spark, root): return inventory.demand_forecast(_cat(spark, root), MONTH_END)


# Logins and requests
def ingest_requests(spark, root): return rq.ingest_to_tables(_cat(spark, root), work_dir(spark, "ingest"), MONTH_END)
def flag_rate_limited(spark, root): return logins.flag_rate_limited(_cat(spark, root))
def otp_outcomes(spark, root): return logins.otp_outcomes(_cat(spark, root))
def login_funnel(spark, root): return logins.login_funnel(_cat(spark, root))
def live_otp_sessions(spark, root): return logins.live_otp_sessions(_cat(spark, root), "2024-01-31 12:00:00")


def replay_request_log(spark, root):
    changes = replay.replay_requests(_cat(spark, root))
    changes.write(work_dir(spark, "replay"), MONTH_END)
    return changes.result


# Quality and maintenance
def constraint_violations(spark, root): return quality.constraint_violations(_cat(spark, root))
def table_counts(spark, root): return quality.table_counts(_cat(spark, root))
def daily_numbers(spark, root): return quality.daily_numbers(_cat(spark, root))


def snapshot_tables(spark, root):
    return quality.snapshot_tables(_cat(spark, root), work_dir(spark, "snapshots"), MONTH_END)


def purge_old_rows(spark, root):
    """Write the kept pings and requests as a new version and report kept/dropped rows."""
    kept, counts = quality.purge_old_rows(_cat(spark, root), AS_OF, 7)
    write_tables(work_dir(spark, "purged"), MONTH_END, kept)
    return counts


# Streams
def stream_agent_locations(spark, root):
    from haat.streaming.locations import stream_agent_locations as run
    return run(spark, os.path.join(root, "agent_pings.parquet"), work_dir(spark, "locations"))


def stream_daily_revenue(spark, root):
    from haat.streaming.revenue import stream_daily_revenue as run
    return run(spark, os.path.join(root, "market_orders.parquet"), work_dir(spark, "daily_revenue"), "3 days")


def stream_job_updates(spark, root):
    from haat.streaming.jobs import stream_job_updates as run
    return run(spark, root, os.path.join(root, "app_requests.parquet"), work_dir(spark, "job_updates"))


def stream_request_ingest(spark, root):
    from haat.streaming.ingest import stream_request_ingest as run
    return run(spark, os.path.join(root, "app_requests.parquet"), work_dir(spark, "request_ingest"))


def stream_flag_rate_limited(spark, root):
    from haat.streaming.ratelimit import stream_flag_rate_limited as run
    return run(spark, os.path.join(root, "app_requests.parquet"), work_dir(spark, "rate_limit"))


def stream_otp_outcomes(spark, root):
    from haat.streaming.otp import stream_otp_outcomes as run
    return run(spark, os.path.join(root, "app_requests.parquet"), work_dir(spark, "otp_outcomes"))
