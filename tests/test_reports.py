"""The login funnel against a replay of the log, appended rows, and rules between tables."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from haat.plans import inventory, quality
from haat.sources.schemas import schema_of
from haat.sources.versions import read_version
from tests.test_changes import PACKS, PRODUCT, STORED_ORDER, USER
from tests.test_quality import LINE
from tests.tiny import D, catalog, ts


def replayed_funnel(rows, known: set[str]) -> dict:
    """The funnel by going through the requests one by one."""
    days, sessions, ever = defaultdict(Counter), {}, set()
    for r in sorted({r["seq"]: r for r in rows}.values(), key=lambda r: (r["ts"], r["seq"])):
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        digits = re.sub("[^0-9]", "", body.get("mobile") or "")
        mobile, day = ("+91" if len(digits) == 10 else "+") + digits, days[r["ts"].date()]
        if r["kind"] == "send_otp":
            day["refused_sends" if len(mobile) < 13 else "sends"] += 1
            if len(mobile) >= 13:
                sessions[mobile] = [r["ts"] + timedelta(minutes=10), 0, False]
            continue
        day["attempts"] += 1
        session = sessions.get(mobile)
        if not session or session[2] or session[0] <= r["ts"]:
            day["expired"] += 1
        elif session[1] == 3:
            day["locked"] += 1
        else:
            session[1] += 1
            session[2] = bool(body.get("matched"))
            day["logins" if session[2] else "incorrect"] += 1
            if session[2] and mobile not in ever:
                ever.add(mobile)
                day["new_accounts"] += mobile not in known
    return days


def test_snapshots_read_back_with_the_same_rows_and_schema(spark, scratch):
    cat = catalog(spark, market_orders=[STORED_ORDER, STORED_ORDER], app_users=[USER])
    counts = {r.table_name: r.rows for r in quality.snapshot_tables(cat, scratch, "v1").collect()}
    assert counts["market_orders"] == 2 and counts["app_users"] == 1 and counts["expenses"] == 0
    for name in ("market_orders", "app_users", "agent_pings"):
        back = read_version(spark, scratch, name, "v1")
        assert back.schema.simpleString() == schema_of(name).simpleString()
        assert back.collect() == cat.table(name).collect()


def test_ordered_products_stay_and_repeated_ids_are_found(spark):
    twin = dict(STORED_ORDER, order_number="H00-20240110-0099")
    stray = dict(LINE, id=902, product_id=77)
    cat = catalog(spark, app_users=[USER], market_orders=[STORED_ORDER, dict(STORED_ORDER), twin], veg_products=[PRODUCT],
                  market_order_lines=[LINE, stray], pack_options=PACKS)
    got = {(r.row_key, r.rule, r.column_name) for r in quality.constraint_violations(
        cat, ["market_orders", "market_order_lines"]).collect()}
    assert got == {("1", "unique", "id"), ("902", "reference", "product_id")}
    changes = quality.delete_with_references(cat, "veg_products", spark.createDataFrame([(PRODUCT["id"],)], "id bigint"))
    assert [(r.key, r.action) for r in changes.result.collect()] == [(PRODUCT["id"], "refused")]
    assert changes.tables["veg_products"].count() == 1


def test_margins_use_all_stock_received_so_far(spark):
    batch = {"id": 1, "product_id": 1, "source": "apmc", "qty_kg": D(10), "total_cost": D(20), "cost_per_kg": D(2),
             "received_at": ts("2023-12-31 23:00:00"), "is_active": False}
    later = dict(batch, id=2, total_cost=D(40), received_at=ts("2024-01-31 23:59:59"))
    after = dict(batch, id=3, total_cost=D(999), received_at=ts("2024-02-01 00:00:00"))
    row, = inventory.product_margin(catalog(spark, market_orders=[STORED_ORDER], market_order_lines=[LINE, dict(LINE)],
                                            stock_batches=[batch, later, after])).collect()
    assert (row.sold_kg, row.revenue, row.cost_per_kg, row.margin, row.margin_share, row.name) == (D(5), D(1), 3.0, -14.0, -14.0, None)
