-- Admin counters as of 2024-01-31 23:59:59 UTC.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT
  (SELECT COUNT(*) FROM o WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31' AND status <> 'cancelled') AS today_orders,
  (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) FROM o
     WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31' AND status <> 'cancelled') AS today_revenue,
  (SELECT COUNT(*) FROM o WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31' AND status = 'delivered') AS today_delivered,
  (SELECT COUNT(*) FROM app_users WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31') AS new_users,
  (SELECT COUNT(*) FROM o WHERE status IN ('placed', 'confirmed')) AS pending_orders,
  (SELECT COUNT(*) FROM farmer_listings WHERE status = 'pending') AS pending_listings
