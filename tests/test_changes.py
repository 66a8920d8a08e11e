"""Request-driven table changes on small made-up logs with odd rows."""

from __future__ import annotations
from haat.sources import requests as rq
from tests.tiny import D, catalog, request, ts

PRODUCT = {"id": 1, "category_id": 1, "category_name": "Veg", "category_sort_order": 1, "category_is_active": True,
           "name": "Tomato", "unit": "kg", "is_active": True, "sort_order": 1,
           "created_at": ts("2023-01-01 00:00:00"), "updated_at": ts("2023-01-01 00:00:00"),
           "stock": {"available_qty": D(10), "min_qty_alert": D(5), "is_available": True,
                     "updated_at": ts("2023-01-01 00:00:00")}}
NO_STOCK = dict(PRODUCT, id=2, name="Okra", stock=None)
PACKS = [{"id": 5, "product_id": 1, "label": "5 kg", "quantity_kg": D(5), "price": D("120.50"), "is_active": True,
          "sort_order": 1},
         {"id": 6, "product_id": 2, "label": "1 kg", "quantity_kg": D(1), "price": D(30), "is_active": True,
          "sort_order": 1}]
ADDRESS = {"id": 100, "label": "Shop", "contact_name": "A", "contact_phone": "1", "address_line1": "1 Road",
           "city": "Tungal", "district": "Gadag", "state": "Karnataka", "is_default": True,
           "created_at": ts("2023-01-01 00:00:00")}
USER = {"id": 7, "mobile": "+915000000007", "is_active": True, "is_verified": True,
        "created_at": ts("2023-01-01 00:00:00"), "updated_at": ts("2023-01-01 00:00:00"), "addresses": [ADDRESS]}
STORED_ORDER = {"id": 1, "order_number": "H00-20240110-0001", "user_id": 7, "address_id": 100,
                "subtotal": D(1), "delivery_charge": D(0), "total_amount": D(1), "payment_method": "cod",
                "payment_status": "pending", "status": "placed", "created_at": ts("2024-01-10 01:00:00"),
                "updated_at": ts("2024-01-10 01:00:00"), "history": []}


ASSIGNMENT = {"id": 50, "agent_id": 3, "order_id": 1, "listing_id": None, "type": "delivery", "status": "accepted",
              "assigned_at": ts("2024-01-10 07:00:00"), "earning_amount": D(25), "earning_paid": False,
              "agent_notes": "old note"}
AGENT = {"id": 3, "name": "Ravi", "mobile": "+915800000003", "is_active": True, "is_available": False,
         "rating": D("4.5"), "total_deliveries": 10, "today_deliveries": 1, "today_earnings": D(25),
         "created_at": ts("2023-01-01 00:00:00")}


def test_ingest_reports_the_first_missing_field(spark):
    reqs = [request(1, "pay_listing", {"payment_ref": "P1"}, "2024-01-10 09:00:00"),
            request(2, "pay_listing", {"listing_id": "9", "payment_ref": "P1", "paid_amount": 5}, "2024-01-10 09:00:00"),
            request(3, "job_status", "", "2024-01-10 09:00:00"),
            request(4, "place_order", {"address_id": 1, "items": [{}, {}]}, "2024-01-10 09:00:00"),
            request(5, "cart", "[1, 2]", "2024-01-10 09:00:00")]
    got = {r.seq: (r.valid, r.error, r.item_count) for r in rq.ingest_requests(catalog(spark, app_requests=reqs)).collect()}
    assert got == {1: (False, "missing_field:listing_id", None), 2: (False, "missing_field:listing_id", None),
                   3: (False, "bad_json", None), 4: (True, None, 2), 5: (False, "bad_json", None)}
