-- Per product and UTC day: kg ordered, offered, collected and received.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), l AS (
  SELECT * FROM market_order_lines QUALIFY row_number() OVER (PARTITION BY id) = 1
), ordered AS (
  SELECT l.product_id, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS day, SUM(l.quantity_kg) AS ordered_kg
  FROM l JOIN o ON o.id = l.order_id WHERE o.status <> 'cancelled' GROUP BY 1, 2
), items AS (
  SELECT status, created_at, collected_at, unnest(items) AS it FROM farmer_listings
), offered AS (
  SELECT it.product_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, SUM(it.estimated_qty_kg) AS offered_kg
  FROM items WHERE status <> 'cancelled' GROUP BY 1, 2
), collected AS (
  SELECT it.product_id, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS day,
         SUM(COALESCE(it.actual_qty_kg, 0)) AS collected_kg
  FROM items WHERE collected_at IS NOT NULL GROUP BY 1, 2
), received AS (
  SELECT product_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, SUM(qty_kg) AS received_kg
  FROM stock_batches GROUP BY 1, 2
), u AS (
  SELECT product_id, day, ordered_kg, NULL AS offered_kg, NULL AS collected_kg, NULL AS received_kg FROM ordered
  UNION ALL SELECT product_id, day, NULL, offered_kg, NULL, NULL FROM offered
  UNION ALL SELECT product_id, day, NULL, NULL, collected_kg, NULL FROM collected
  UNION ALL SELECT product_id, day, NULL, NULL, NULL, received_kg FROM received
)
SELECT product_id, day,
       CAST(COALESCE(SUM(ordered_kg), 0) AS DECIMAL(20,2)) AS ordered_kg,
       CAST(COALESCE(SUM(offered_kg), 0) AS DECIMAL(20,2)) AS offered_kg,
       CAST(COALESCE(SUM(collected_kg), 0) AS DECIMAL(20,2)) AS collected_kg,
       CAST(COALESCE(SUM(received_kg), 0) AS DECIMAL(20,2)) AS received_kg
FROM u GROUP BY product_id, day
HAVING SUM(ordered_kg) <> 0 OR SUM(offered_kg) <> 0 OR SUM(collected_kg) <> 0 OR SUM(received_kg) <> 0
