-- Listings of registered farmers: estimate, actual payout text and display status.
SELECT l.id, l.farmer_name, l.estimated_total,
       CASE WHEN l.actual_total IS NULL THEN 'Not collected' ELSE CAST(l.actual_total AS VARCHAR) END AS actual_display,
       CASE WHEN l.payment_status = 'paid' THEN 'Paid' ELSE l.status END AS status_display
FROM farmer_listings l JOIN app_users u ON u.id = l.user_id
