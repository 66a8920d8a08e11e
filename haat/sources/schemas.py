"""Declared schemas of the marketplace tables.

Tables are always read with these schemas, never inferred, so a file with a drifted type
fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_ADDRESS = (
    "struct<id:bigint,label:string,contact_name:string,contact_phone:string,"
    "address_line1:string,address_line2:string,city:string,district:string,state:string,"
    "pincode:string,location_lat:decimal(10,7),location_lng:decimal(10,7),"
    "is_default:boolean,created_at:timestamp>"
)

TABLES: dict[str, str] = {
    "veg_products": (
        "id bigint, category_id bigint, category_name string, category_name_kannada string, "
        "category_sort_order int, category_is_active boolean, name string, name_kannada string, "
        "description string, image_url string, unit string, is_active boolean, sort_order int, "
        "created_at timestamp, updated_at timestamp, "
        "stock struct<available_qty:decimal(10,2),min_qty_alert:decimal(10,2),"
        "is_available:boolean,updated_at:timestamp>"
    ),
    "pack_options": (
        "id bigint, product_id bigint, label string, quantity_kg decimal(8,2), "
        "price decimal(10,2), is_active boolean, sort_order int"
    ),
    "agents": (
        "id bigint, name string, mobile string, email string, vehicle_type string, "
        "vehicle_number string, zone string, is_active boolean, is_available boolean, "
        "current_lat decimal(10,7), current_lng decimal(10,7), last_location_at timestamp, "
        "rating decimal(3,2), total_deliveries bigint, today_deliveries bigint, "
        "today_earnings decimal(10,2), created_at timestamp"
    ),
    "app_users": (
        "id bigint, mobile string, name string, business_name string, business_type string, "
        "email string, is_active boolean, is_verified boolean, created_at timestamp, "
        f"updated_at timestamp, last_login_at timestamp, addresses array<{_ADDRESS}>"
    ),
    "market_orders": (
        "id bigint, order_number string, user_id bigint, address_id bigint, "
        "delivery_time string, delivery_notes string, subtotal decimal(10,2), "
        "delivery_charge decimal(10,2), total_amount decimal(10,2), payment_method string, "
        "payment_status string, upi_transaction_id string, status string, "
        "cancelled_reason string, location_lat decimal(10,7), location_lng decimal(10,7), "
        "created_at timestamp, updated_at timestamp, "
        "history array<struct<id:bigint,to_status:string,changed_by:string,note:string,"
        "created_at:timestamp>>"
    ),
    "market_order_lines": (
        "id bigint, order_id bigint, product_id bigint, quantity_option_id bigint, "
        "product_name string, quantity_label string, quantity_kg decimal(8,2), "
        "unit_price decimal(10,2), total_price decimal(10,2)"
    ),
    "farmer_listings": (
        "id bigint, listing_number string, user_id bigint, farmer_name string, "
        "farmer_mobile string, village string, taluk string, district string, pincode string, "
        "landmark string, pickup_time string, location_lat decimal(10,7), "
        "location_lng decimal(10,7), estimated_total decimal(10,2), actual_total decimal(10,2), "
        "status string, agent_name string, agent_mobile string, pickup_notes string, "
        "payment_method string, farmer_upi_number string, payment_status string, "
        "payment_ref string, paid_at timestamp, collected_at timestamp, created_at timestamp, "
        "updated_at timestamp, "
        "items array<struct<id:bigint,product_id:bigint,product_name:string,"
        "estimated_qty_kg:decimal(8,2),actual_qty_kg:decimal(8,2),price_per_kg:decimal(8,2),"
        "estimated_amount:decimal(10,2),actual_amount:decimal(10,2),quality_grade:string>>"
    ),
    "agent_assignments": (
        "id bigint, agent_id bigint, order_id bigint, listing_id bigint, type string, "
        "status string, assigned_at timestamp, accepted_at timestamp, picked_at timestamp, "
        "delivered_at timestamp, agent_notes string, proof_photo_url string, "
        "earning_amount decimal(8,2), earning_paid boolean"
    ),
    "agent_pings": (
        "id bigint, agent_id bigint, lat decimal(10,7), lng decimal(10,7), recorded_at timestamp"
    ),
    "stock_batches": (
        "id bigint, product_id bigint, source string, source_ref string, qty_kg decimal(10,2), "
        "cost_per_kg decimal(8,2), total_cost decimal(10,2), received_at timestamp, "
        "batch_number string, quality_grade string, location string, is_active boolean, "
        "dispatches array<struct<id:bigint,order_id:bigint,qty_kg:decimal(10,2),"
        "dispatched_at:timestamp>>"
    ),
    "expenses": (
        "id bigint, category string, amount decimal(10,2), description string, paid_to string, "
        "payment_mode string, payment_ref string, expense_date date, recorded_by string, "
        "created_at timestamp"
    ),
    "app_requests": (
        "seq bigint, ts timestamp, received_at timestamp, client string, kind string, "
        "actor_id bigint, body string"
    ),
    "login_requests": (
        "seq bigint, ts timestamp, received_at timestamp, client string, kind string, "
        "actor_id bigint, body string"
    ),
}

# Tables whose exported files may hold identical copies of a row, and the column naming it.
COPY_KEYS: dict[str, str] = {
    "market_orders": "id",
    "market_order_lines": "id",
    "agent_pings": "id",
    "app_requests": "seq",
    "login_requests": "seq",
}

# Large time-stamped tables and the column a snapshot splits them by (UTC day).
DAY_COLUMNS: dict[str, str] = {
    "market_orders": "created_at",
    "agent_pings": "recorded_at",
    "app_requests": "ts",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name])
