-- Per product: active batch kg less every dispatch, and active stock value.
WITH b AS (
  SELECT product_id,
         SUM(CASE WHEN is_active THEN qty_kg ELSE 0 END) AS active_kg,
         SUM(CASE WHEN is_active THEN qty_kg * cost_per_kg END) AS value
  FROM stock_batches GROUP BY product_id
), d AS (
  SELECT product_id, SUM(x.qty_kg) AS dispatched
  FROM (SELECT product_id, unnest(dispatches) AS x FROM stock_batches) GROUP BY product_id
), s AS (
  SELECT p.id AS product_id, p.name,
         CAST(COALESCE(active_kg, 0) - COALESCE(dispatched, 0) AS DECIMAL(20,2)) AS available_kg,
         CAST(COALESCE(value, 0) AS DECIMAL(30,4)) AS stock_value
  FROM veg_products p LEFT JOIN b ON b.product_id = p.id LEFT JOIN d ON d.product_id = p.id
)
SELECT *, CAST(row_number() OVER (ORDER BY available_kg DESC, product_id) AS INTEGER) AS position FROM s
