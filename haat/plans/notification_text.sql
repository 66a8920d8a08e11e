-- The admin notice of each stored order as written at placement.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), n AS (
  SELECT order_id, COUNT(DISTINCT id) AS lines FROM market_order_lines GROUP BY order_id
)
SELECT o.id AS order_id, 'New Order: ' || o.order_number AS title,
       '₹' || CAST(CAST(round(o.total_amount, 0) AS DECIMAL(20,0)) AS VARCHAR) || ' · ' || CAST(COALESCE(n.lines, 0) AS VARCHAR)
         || ' items · ' || upper(o.payment_method) || ' · '
         || COALESCE(list_filter(u.addresses, lambda x: x.id = o.address_id)[1].city, '') AS body
FROM o LEFT JOIN n ON n.order_id = o.id LEFT JOIN app_users u ON u.id = o.user_id
