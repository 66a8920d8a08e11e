-- Open jobs with their order, payment, delivery address and customer, newest first per agent.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), oa AS (
  SELECT o.id, o.order_number, o.total_amount, o.payment_method, o.payment_status, u.name AS customer_name,
         u.mobile AS customer_mobile,
         list_filter(u.addresses, lambda x: x.id = o.address_id)[1] AS a
  FROM o LEFT JOIN app_users u ON u.id = o.user_id
)
SELECT j.id AS assignment_id, j.agent_id, j.type, j.status, j.assigned_at, oa.order_number, oa.total_amount,
       oa.payment_method, oa.payment_status, oa.a.address_line1 AS address_line1, oa.a.city AS city,
       oa.a.location_lat AS location_lat, oa.a.location_lng AS location_lng, oa.customer_name, oa.customer_mobile,
       CAST(row_number() OVER (PARTITION BY j.agent_id ORDER BY j.assigned_at DESC, j.id DESC) AS INTEGER) AS position
FROM agent_assignments j LEFT JOIN oa ON oa.id = j.order_id
WHERE j.status NOT IN ('delivered', 'failed')
