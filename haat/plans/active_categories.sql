-- Active categories in display order.
WITH c AS (
  SELECT DISTINCT category_id, category_name, category_name_kannada, category_sort_order
  FROM veg_products WHERE category_is_active
)
SELECT *, CAST(row_number() OVER (ORDER BY category_sort_order, category_id) AS INTEGER) AS position FROM c
