-- Active batches of known products, latest received first.
SELECT b.id, b.product_id, p.name AS product_name, p.name_kannada, b.batch_number, b.source, b.qty_kg, b.cost_per_kg,
       b.total_cost, b.quality_grade, b.location, b.received_at,
       CAST(row_number() OVER (ORDER BY b.received_at DESC, b.id DESC) AS INTEGER) AS position
FROM stock_batches b JOIN veg_products p ON p.id = b.product_id
WHERE b.is_active
