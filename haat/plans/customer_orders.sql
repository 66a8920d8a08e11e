-- Every user with their orders to their own addresses, newest first.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), oa AS (
  SELECT o.*, list_filter(u.addresses, lambda x: x.id = o.address_id)[1] AS a
  FROM o JOIN app_users u ON u.id = o.user_id
), per AS (
  SELECT user_id, list({'id': id, 'order_number': order_number, 'status': status, 'total_amount': total_amount,
                        'payment_method': payment_method, 'created_at': created_at,
                        'address_line1': a.address_line1, 'city': a.city} ORDER BY created_at DESC, id DESC) AS orders
  FROM oa WHERE a IS NOT NULL GROUP BY user_id
)
SELECT u.id AS user_id, u.name, u.mobile, COALESCE(per.orders, []) AS orders
FROM app_users u LEFT JOIN per ON per.user_id = u.id
