-- Thirteen measures of 2024-01-31 (UTC), as of its last second.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), t AS (
  SELECT * FROM o WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31'
), m AS (
  SELECT
    (SELECT COUNT(*) FROM t WHERE status <> 'cancelled') AS today_orders,
    (SELECT COALESCE(SUM(total_amount), 0) FROM t WHERE status <> 'cancelled') AS today_revenue,
    (SELECT COUNT(*) FROM t WHERE status = 'delivered') AS delivered,
    (SELECT COALESCE(SUM(total_amount), 0) FROM t WHERE status = 'delivered') AS delivered_revenue,
    (SELECT COALESCE(SUM(total_amount), 0) FROM t WHERE payment_status = 'paid' AND payment_method = 'cod') AS cod_collected,
    (SELECT COALESCE(SUM(total_amount), 0) FROM t WHERE payment_status = 'paid' AND payment_method = 'upi') AS upi_received,
    (SELECT COALESCE(SUM(actual_total), 0) FROM farmer_listings
       WHERE CAST(paid_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31') AS farmer_paid,
    (SELECT COALESCE(SUM(earning_amount), 0) FROM agent_assignments
       WHERE status = 'delivered' AND CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31') AS agent_paid,
    (SELECT COALESCE(SUM(amount), 0) FROM expenses WHERE expense_date = DATE '2024-01-31') AS expenses,
    (SELECT COUNT(*) FROM farmer_listings WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31') AS farmer_listings,
    (SELECT COUNT(*) FROM agents WHERE is_available) AS active_agents,
    (SELECT COALESCE(SUM(qty_kg), 0) FROM stock_batches
       WHERE is_active AND received_at >= TIMESTAMPTZ '2024-01-30 23:59:59+00') AS inventory_kg
)
SELECT today_orders, CAST(today_revenue AS DECIMAL(20,2)) AS today_revenue, delivered,
       CAST(delivered_revenue AS DECIMAL(20,2)) AS delivered_revenue, CAST(cod_collected AS DECIMAL(20,2)) AS cod_collected,
       CAST(upi_received AS DECIMAL(20,2)) AS upi_received, CAST(farmer_paid AS DECIMAL(20,2)) AS farmer_paid,
       CAST(agent_paid AS DECIMAL(20,2)) AS agent_paid, CAST(expenses AS DECIMAL(20,2)) AS expenses,
       CAST(today_revenue - farmer_paid - agent_paid - expenses AS DECIMAL(23,2)) AS net_today,
       farmer_listings, active_agents, CAST(inventory_kg AS DECIMAL(20,2)) AS inventory_kg
FROM m
