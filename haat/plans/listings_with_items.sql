-- Listings with compact items (null when none), newest first per farmer.
SELECT user_id, id, listing_number, status, estimated_total, actual_total,
       CASE WHEN len(items) > 0 THEN
         list_transform(list_sort(list_transform(items, lambda i: {'k': i.id, 'v': i})), lambda x: {
           'name': x.v.product_name, 'estimatedQty': x.v.estimated_qty_kg, 'actualQty': x.v.actual_qty_kg,
           'pricePerKg': x.v.price_per_kg, 'estimatedAmt': x.v.estimated_amount, 'actualAmt': x.v.actual_amount})
       END AS items,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position
FROM farmer_listings
