-- Every notice to the admins with its text.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), n AS (
  SELECT order_id, COUNT(DISTINCT id) AS lines FROM market_order_lines GROUP BY order_id
), l AS (
  SELECT *, CAST(floor(estimated_total) AS BIGINT) AS whole,
         regexp_replace(lpad(CAST(CAST((estimated_total - floor(estimated_total)) * 100 AS INT) AS VARCHAR), 2, '0'), '0+$', '') AS part
  FROM farmer_listings
)
SELECT 'new_order' AS type, o.id AS source_id, o.id AS reference_id, 'New Order: ' || o.order_number AS title,
       '₹' || CAST(CAST(round(o.total_amount, 0) AS DECIMAL(20,0)) AS VARCHAR) || ' · ' || CAST(COALESCE(n.lines, 0) AS VARCHAR)
         || ' items · ' || upper(o.payment_method) || ' · '
         || COALESCE(list_filter(u.addresses, lambda x: x.id = o.address_id)[1].city, '') AS body, o.created_at
FROM o LEFT JOIN n ON n.order_id = o.id LEFT JOIN app_users u ON u.id = o.user_id
UNION ALL
SELECT 'new_farmer_listing', id, id, 'New Farmer Listing: ' || listing_number,
       farmer_name || ' from ' || village || ' — Est. ₹'
         || CASE WHEN whole < 1000 THEN CAST(whole AS VARCHAR)
                 ELSE regexp_replace(CAST(whole // 1000 AS VARCHAR), '(\d)(\d\d)$', '\1,\2') || ',' || lpad(CAST(whole % 1000 AS VARCHAR), 3, '0') END
         || CASE WHEN part = '' THEN '' ELSE '.' || part END
         || ' — ' || CAST(COALESCE(len(items), 0) AS VARCHAR) || ' item(s)', created_at
FROM l
UNION ALL
SELECT 'order_status', a.id, a.order_id, '✅ Delivered: ' || COALESCE(o.order_number, CAST(a.order_id AS VARCHAR)),
       'Agent ' || COALESCE(g.name, '') || ' confirmed delivery', a.delivered_at
FROM agent_assignments a LEFT JOIN o ON o.id = a.order_id LEFT JOIN agents g ON g.id = a.agent_id
WHERE a.status = 'delivered' AND a.order_id IS NOT NULL
