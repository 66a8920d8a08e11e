-- Delivered orders to cities containing 'hul', newest first, first page of 50.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), a AS (SELECT id AS user_id, name, mobile, unnest(addresses) AS a FROM app_users)
SELECT o.id, o.order_number, o.status, o.total_amount, o.created_at, a.name AS customer_name, a.mobile,
       a.a.address_line1 AS address_line1, a.a.city AS city,
       CAST(row_number() OVER (ORDER BY o.created_at DESC, o.id DESC) AS INTEGER) AS position
FROM o JOIN a ON a.user_id = o.user_id AND a.a.id = o.address_id
WHERE o.status = 'delivered' AND lower(a.a.city) LIKE '%hul%'
QUALIFY position <= 50
