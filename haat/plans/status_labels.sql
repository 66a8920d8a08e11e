-- Orders per display label of their status.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT CASE status WHEN 'placed' THEN 'Order Placed' WHEN 'confirmed' THEN 'Confirmed'
         WHEN 'processing' THEN 'Processing' WHEN 'out_for_delivery' THEN 'Out for Delivery'
         WHEN 'delivered' THEN 'Delivered ✓' WHEN 'cancelled' THEN 'Cancelled' ELSE 'Order Placed' END AS label,
       COUNT(*) AS orders
FROM o GROUP BY 1
