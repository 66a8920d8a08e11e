-- Catalog products whose name contains 'tom' (any case), or whose Kannada name contains it.
SELECT id, name FROM veg_products
WHERE is_active AND category_is_active
  AND (contains(lower(name), 'tom') OR contains(COALESCE(name_kannada, ''), 'tom'))
