-- Per farmer with listings: counts, values and last listing time.
SELECT l.user_id, any_value(u.name) AS name, COUNT(*) AS listings,
       COUNT(*) FILTER (WHERE l.status IN ('collected', 'paid')) AS collected,
       COUNT(*) FILTER (WHERE l.payment_status = 'paid') AS paid,
       CAST(SUM(l.estimated_total) AS DECIMAL(20,2)) AS estimated_value,
       CAST(COALESCE(SUM(COALESCE(l.actual_total, 0)) FILTER (WHERE l.payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS paid_value,
       max(l.created_at) AS last_listing_at
FROM farmer_listings l LEFT JOIN app_users u ON u.id = l.user_id
GROUP BY l.user_id
