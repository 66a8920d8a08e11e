-- Orders and revenue per UTC day of January 2024, non-cancelled orders once per id.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM o
WHERE status <> 'cancelled'
  AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY 1
