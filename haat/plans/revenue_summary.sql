-- Revenue of non-cancelled orders created on a UTC day in January 2024, one row.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), c AS (
  SELECT * FROM o
  WHERE status <> 'cancelled'
    AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
)
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(CASE WHEN payment_method = 'cod' THEN total_amount END), 0) AS DECIMAL(20,2)) AS cod_revenue,
       CAST(COALESCE(SUM(CASE WHEN payment_method = 'upi' THEN total_amount END), 0) AS DECIMAL(20,2)) AS upi_revenue,
       COUNT(*) AS order_count,
       CAST(COALESCE(SUM(CASE WHEN status = 'delivered' THEN total_amount END), 0) AS DECIMAL(20,2)) AS collected_revenue
FROM c
