-- Active products of active categories with stock flag and active packs.
WITH packs AS (
  SELECT product_id, list({'id': id, 'label': label, 'quantity_kg': quantity_kg, 'price': price}
                          ORDER BY sort_order, id) AS options
  FROM pack_options WHERE is_active GROUP BY product_id
)
SELECT p.id, p.category_id, p.category_name, p.name, p.name_kannada, p.unit,
       COALESCE(p.stock.is_available, false) AS in_stock, p.stock.available_qty AS available_qty,
       COALESCE(packs.options, []) AS options,
       CAST(row_number() OVER (ORDER BY p.category_sort_order, p.category_id, p.sort_order, p.id) AS INTEGER) AS position
FROM veg_products p LEFT JOIN packs ON packs.product_id = p.id
WHERE p.is_active AND p.category_is_active
