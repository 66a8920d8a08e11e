-- Paid listings in districts containing 'hul', newest first, top 200.
SELECT l.id, l.listing_number, l.farmer_name, u.mobile AS registered_mobile, l.district, l.status, l.estimated_total,
       CAST(COALESCE(len(l.items), 0) AS INTEGER) AS item_count, l.created_at,
       CAST(row_number() OVER (ORDER BY l.created_at DESC, l.id DESC) AS INTEGER) AS position
FROM farmer_listings l JOIN app_users u ON u.id = l.user_id
WHERE l.status = 'paid' AND lower(l.district) LIKE '%hul%'
QUALIFY position <= 200
