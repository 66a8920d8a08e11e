-- Products with non-negative computed stock, flagged below 20 kg.
WITH b AS (
  SELECT product_id, SUM(CASE WHEN is_active THEN qty_kg ELSE 0 END) AS active_kg FROM stock_batches GROUP BY product_id
), d AS (
  SELECT product_id, SUM(x.qty_kg) AS dispatched
  FROM (SELECT product_id, unnest(dispatches) AS x FROM stock_batches) GROUP BY product_id
), s AS (
  SELECT p.id AS product_id, p.name, CAST(COALESCE(active_kg, 0) - COALESCE(dispatched, 0) AS DECIMAL(20,2)) AS available_kg
  FROM veg_products p LEFT JOIN b ON b.product_id = p.id LEFT JOIN d ON d.product_id = p.id
)
SELECT product_id, name, available_kg, available_kg < 20 AS is_low FROM s WHERE available_kg >= 0
