"""Plan shape and report laws on the sf0.01 tables."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haat import entrypoints
from haat.plans import finance
from haat.sources.catalog import Catalog

REPORTS = ["finance_summary", "finance_today", "admin_dashboard", "agent_jobs", "agent_earnings",
           "agent_leaderboard", "agent_dashboard", "latest_locations", "agent_daily_track", "search_orders",
           "order_details", "customer_orders", "customer_value", "current_stock", "supply_demand_by_product",
           "product_catalog", "search_listings", "approx_daily_buyers", "order_value_quantiles", "daily_numbers",
           "price_order_lines", "place_orders", "apply_job_events", "otp_outcomes", "constraint_violations"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_cartesian_product_or_row_python(spark, sf001, name):
    plan = physical(getattr(entrypoints, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_date_bounds_reach_the_parquet_scan(spark, sf001):
    df = finance.revenue_summary(Catalog(spark, sf001), "2024-01-01", "2024-01-31")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "GreaterThanOrEqual(created_at,2024-01-01" in plan and "LessThan(created_at,2024-02-01" in plan
    assert "ReadSchema: struct<id:bigint,total_amount:decimal(10,2),payment_method:string,status:string," in plan


def test_revenue_laws(spark, sf001):
    cat = Catalog(spark, sf001)
    [r] = finance.revenue_summary(cat, "2024-01-01", "2024-01-31").collect()
    assert r.cod_revenue + r.upi_revenue == r.revenue
    days = finance.daily_revenue(cat, "2024-01-01", "2024-01-31").agg(F.sum("revenue"), F.sum("orders")).first()
    assert days[0] == r.revenue and days[1] == r.order_count
    [t] = finance.expense_total(cat, "2024-01-01", "2024-01-31").collect()
    cats = finance.expense_breakdown(cat, "2024-01-01", "2024-01-31").agg(F.sum("total")).first()[0]
    assert (cats or Decimal(0)) == t.total
    [s] = finance.finance_summary(cat, "2024-01-01", "2024-01-31").collect()
    assert s.gross_profit == s.revenue - s.farmer_payouts - s.agent_payouts - s.total_expenses


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    cat = Catalog(spark, sf001)
    shuffled = cat.with_tables(**{n: cat.table(n).repartition(7) for n in
                                  ("market_orders", "farmer_listings", "agent_assignments", "expenses")})
    a = finance.daily_finance(cat, "2023-11-03", "2024-01-31").collect()
    b = finance.daily_finance(shuffled, "2023-11-03", "2024-01-31").collect()
    assert sorted(a) == sorted(b)
