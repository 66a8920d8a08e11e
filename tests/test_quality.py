"""Rule checks, reference-aware deletes and key-respecting inserts on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from haat.operators.rows import top_stored
from haat.plans import products, quality
from haat.sources import requests as rq
from tests.test_changes import ADDRESS, AGENT, ASSIGNMENT, PACKS, PRODUCT, STORED_ORDER, USER
from tests.tiny import D, catalog, request, ts

LINE = {"id": 900, "order_id": 1, "product_id": 1, "quantity_option_id": 5, "product_name": "Tomato",
        "quantity_label": "5 kg", "quantity_kg": D(5), "unit_price": D(1), "total_price": D(1)}


def test_constraint_violations_find_each_broken_rule(spark):
    # Made-up broken rows: a bad enum, a repeated mobile, an over-long order number, a
    # dangling user, a line of a missing order, an order to someone else's address and
    # a pack of a product that is not in the catalog.
    bad_user = dict(USER, id=8, mobile=USER["mobile"], business_type="spaceship", addresses=[])
    bad_order = dict(STORED_ORDER, id=2, order_number="H00-" + "9" * 30, user_id=42)
    stray = dict(STORED_ORDER, id=3, order_number="H00-20240110-0003", address_id=555)
    orphan_line = dict(LINE, id=901, order_id=77)
    cat = catalog(spark, app_users=[USER, bad_user], market_orders=[STORED_ORDER, bad_order, stray],
                  market_order_lines=[LINE, orphan_line], veg_products=[PRODUCT], pack_options=PACKS,
                  agents=[AGENT], agent_assignments=[ASSIGNMENT])
    got = {(r.table_name, r.row_key, r.rule, r.column_name) for r in quality.constraint_violations(cat).collect()}
    assert got == {
        ("app_users", "8", "allowed_values", "business_type"),
        ("app_users", "7", "unique", "mobile"), ("app_users", "8", "unique", "mobile"),
        ("market_orders", "2", "max_length", "order_number"),
        ("market_orders", "2", "reference", "user_id"),
        ("market_orders", "2", "reference", "address_id"),
        ("market_orders", "3", "reference", "address_id"),
        ("market_order_lines", "901", "reference", "order_id"),
        ("pack_options", "6", "reference", "product_id"),
    }


def test_keys_of_stored_copies_are_not_repeated(spark):
    """Made-up tables: one order is stored three times, another id belongs to two different orders."""
    other = dict(STORED_ORDER, id=2, order_number="H00-20240110-0002")
    cat = catalog(spark, app_users=[USER], agents=[AGENT, dict(AGENT, id=99)],
                  market_orders=[STORED_ORDER] * 3 + [other, dict(other, order_number="H00-20240110-0009")])
    got = {(r.table_name, r.row_key, r.rule, r.column_name) for r in quality.constraint_violations(cat).collect()}
    assert got == {("market_orders", "2", "unique", "id"), ("agents", str(AGENT["id"]), "unique", "mobile"), ("agents", "99", "unique", "mobile")}


def test_pages_count_stored_copies_once(spark):
    """Made-up rows in which copies of the newest fill the first pages."""
    rows = spark.createDataFrame([(9, 5)] * 40 + [(None, 4)] * 30 + [(k, k) for k in (3, 3, 2, 1)], "id int, t int")
    for limit, offset, want in ((3, 0, [9, None, 3]), (2, 2, [3, 2]), (9, 0, [9, None, 3, 2, 1])):
        page = top_stored(rows, "id", [F.col("t").desc()], limit, offset)
        assert [r.id for r in page.orderBy("position").collect()] == want
    assert top_stored(rows.limit(0), "id", [F.col("t").desc()], 3).count() == 0


def test_deletes_cascade_null_or_refuse(spark):
    idle = dict(USER, id=9, mobile="+915000000009", is_active=False, addresses=[dict(ADDRESS, id=300)])
    cat = catalog(spark, app_users=[USER, idle], market_orders=[STORED_ORDER], market_order_lines=[LINE, LINE],
                  agent_assignments=[ASSIGNMENT])  # made-up: the line is stored twice
    keys = spark.createDataFrame([(7,), (9,)], "id bigint")
    changes = quality.delete_with_references(cat, "app_users", keys)
    tables, report = changes.tables, changes.result
    assert {r.id for r in tables["app_users"].collect()} == {7}
    assert {(r.key, r.action) for r in report.where(F.col("table_name") == "app_users").collect()} == {
        (7, "refused"), (9, "deleted")}
    orders = spark.createDataFrame([(1,)], "id bigint")
    changes = quality.delete_with_references(cat, "market_orders", orders)
    tables, report = changes.tables, changes.result
    assert tables["market_orders"].count() == 0 and tables["market_order_lines"].count() == 0
    assert [r.order_id for r in tables["agent_assignments"].collect()] == [None]
    assert {(r.table_name, r.action, r.affected) for r in report.collect()} == {
        ("market_orders", "deleted", 1), ("market_order_lines", "cascade", 1), ("agent_assignments", "set_null", 1)}


def test_a_refusal_deep_in_a_cascade_refuses_the_whole_delete(spark):
    # Product 1 takes pack 5 with it, which a line of product 2 names; product 2 takes pack 6.
    cat = catalog(spark, veg_products=[PRODUCT, dict(PRODUCT, id=2), dict(PRODUCT, id=3)], pack_options=PACKS,
                  market_order_lines=[dict(LINE, product_id=3)])
    changes = quality.delete_with_references(cat, "veg_products", spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint"))
    assert {tuple(r) for r in changes.result.collect()} == {
        ("veg_products", 1, "refused", 0), ("veg_products", 2, "deleted", 1), ("veg_products", 3, "refused", 0), ("pack_options", 2, "cascade", 1)}
    assert {r.id for r in changes.tables["veg_products"].collect()} == {1, 3}
    assert {r.id for r in changes.tables["pack_options"].collect()} == {5}


def test_insert_new_keys_keeps_the_first_unseen(spark):
    existing = spark.createDataFrame([("+911",)], "mobile string")
    new = spark.createDataFrame([("+911", 1), ("+922", 3), ("+922", 2), ("+933", 4)], "mobile string, seq int")
    rows, decisions = quality.insert_new_keys(existing, new, "mobile", ["seq"])
    assert sorted(tuple(r) for r in rows.collect()) == [("+922", 2), ("+933", 4)]
    assert {(r.key, r.reason) for r in decisions.collect()} == {
        ("+911", "exists"), ("+922", None), ("+922", "repeated"), ("+933", None)}


def test_product_tags_take_the_first_listed_keyword(spark):
    names = ["Green Chilli (Hot)", "ONION red", "Bitter Gourd", "Celery"]
    rows = [dict(PRODUCT, id=i + 1, name=n) for i, n in enumerate(names)]
    got = {r.name: (r.keyword, r.tag) for r in products.product_tags(catalog(spark, veg_products=rows)).collect()}
    assert got == {"Green Chilli (Hot)": ("chilli", "fruit"), "ONION red": ("onion", "bulb"),
                   "Bitter Gourd": ("gourd", "gourd"), "Celery": (None, "vegetable")}


def test_ingest_writes_one_committed_version(spark, scratch):
    reqs = [request(1, "order_status", {"order_id": 1, "status": "confirmed"}, "2024-01-10 09:00:00"),
            request(2, "order_status", "{", "2024-01-10 09:01:00")]
    cat = catalog(spark, app_requests=reqs + [dict(reqs[0])])
    out = rq.ingest_to_tables(cat, scratch, "v1")
    assert sorted((r.seq, r.valid) for r in out.collect()) == [(1, True), (2, False)]
    cmds = spark.read.parquet(f"{scratch}/v1/commands").where("kind = 'order_status'")
    assert [(r.seq, r.order_status.status) for r in cmds.collect()] == [(1, "confirmed")]
    assert [r.error for r in spark.read.parquet(f"{scratch}/v1/quarantine").collect()] == ["bad_json"]


def test_listing_details_only_for_the_owner(spark):
    from haat.plans import listings
    from haat.operators.rows import replace_rows

    listing = {"id": 5, "listing_number": "FARM-20240110-0001", "user_id": 7, "farmer_name": "F", "farmer_mobile": "1",
               "village": "V", "district": "D", "estimated_total": D(10), "status": "pending",
               "payment_method": "upi", "payment_status": "pending", "created_at": ts("2024-01-10 01:00:00"),
               "updated_at": ts("2024-01-10 01:00:00"), "items": None}
    cat = catalog(spark, farmer_listings=[listing])
    asks = spark.createDataFrame([(5, 7), (5, 8), (6, 7)], "listing_id bigint, user_id bigint")
    got = listings.listing_details(cat, asks).collect()
    assert [(r.listing_id, r.user_id, r.items) for r in got] == [(5, 7, [])]
    fixed = replace_rows(cat.table("farmer_listings"), spark.createDataFrame([(5,)], "id bigint"),
                         cat.table("farmer_listings").withColumn("status", F.lit("cancelled")), ["id"])
    assert [(r.id, r.status) for r in fixed.collect()] == [(5, "cancelled")]
