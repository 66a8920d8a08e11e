-- Per agent: jobs delivered in the 7 days before 2024-01-31 23:59:59 with order details.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), d AS (
  SELECT j.agent_id, j.id AS assignment_id, o.order_number, o.total_amount,
         list_filter(u.addresses, lambda x: x.id = o.address_id)[1].city AS city, u.name AS customer_name,
         j.earning_amount, j.delivered_at
  FROM agent_assignments j LEFT JOIN o ON o.id = j.order_id LEFT JOIN app_users u ON u.id = o.user_id
  WHERE j.status = 'delivered' AND j.delivered_at >= TIMESTAMPTZ '2024-01-24 23:59:59+00'
), per AS (
  SELECT agent_id, SUM(earning_amount) AS total, COUNT(*) AS count,
         list({'assignment_id': assignment_id, 'order_number': order_number, 'total_amount': total_amount,
               'city': city, 'customer_name': customer_name, 'earning_amount': earning_amount,
               'delivered_at': delivered_at} ORDER BY delivered_at DESC, assignment_id DESC) AS deliveries
  FROM d GROUP BY agent_id
)
SELECT a.id AS agent_id, CAST(COALESCE(per.total, 0) AS DECIMAL(20,2)) AS total, COALESCE(per.count, 0) AS count,
       COALESCE(per.deliveries, []) AS deliveries
FROM agents a LEFT JOIN per ON per.agent_id = a.id
