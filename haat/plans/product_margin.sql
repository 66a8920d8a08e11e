-- Sales per product and month, and their margin over the average cost of stock so far.
WITH o AS (
  SELECT id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM (SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) WHERE status <> 'cancelled'
), s AS (
  SELECT product_id, month, SUM(quantity_kg) AS sold_kg, SUM(total_price) AS revenue
  FROM (SELECT * FROM market_order_lines QUALIFY row_number() OVER (PARTITION BY id) = 1) l JOIN o ON o.id = l.order_id
  GROUP BY ALL
), c AS (
  SELECT s.product_id, s.month, any_value(sold_kg) AS sold_kg, any_value(revenue) AS revenue,
         CAST(SUM(b.total_cost) AS DOUBLE) / NULLIF(CAST(SUM(b.qty_kg) AS DOUBLE), 0) AS cost_per_kg
  FROM s LEFT JOIN stock_batches b ON b.product_id = s.product_id
       AND b.received_at AT TIME ZONE 'UTC' < s.month + INTERVAL 1 MONTH
  GROUP BY s.product_id, s.month
)
SELECT product_id, month, name, sold_kg, revenue, cost_per_kg,
       CAST(revenue AS DOUBLE) - CAST(sold_kg AS DOUBLE) * cost_per_kg AS margin,
       (CAST(revenue AS DOUBLE) - CAST(sold_kg AS DOUBLE) * cost_per_kg) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_share
FROM c LEFT JOIN veg_products p ON p.id = c.product_id
