-- The 50 latest admin notifications rebuilt from orders, listings and deliveries.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), n AS (
  SELECT 'new_order' AS type, id AS reference_id, created_at FROM o
  UNION ALL SELECT 'new_farmer_listing', id, created_at FROM farmer_listings
  UNION ALL SELECT 'order_status', order_id, delivered_at FROM agent_assignments
            WHERE status = 'delivered' AND order_id IS NOT NULL
)
SELECT type, reference_id, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC, type, reference_id DESC) AS INTEGER) AS position
FROM n QUALIFY position <= 50
