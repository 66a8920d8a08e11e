-- Top 100 customers by last order time (users without orders last), ties by id.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), per AS (
  SELECT user_id, COUNT(*) AS order_count, SUM(total_amount) AS total_spent, max(created_at) AS last_order_at
  FROM o GROUP BY user_id
)
SELECT u.id AS user_id, u.name, u.mobile, u.business_name, COALESCE(order_count, 0) AS order_count,
       CAST(COALESCE(total_spent, 0) AS DECIMAL(20,2)) AS total_spent, last_order_at,
       CAST(row_number() OVER (ORDER BY last_order_at DESC NULLS LAST, u.id) AS INTEGER) AS position
FROM app_users u LEFT JOIN per ON per.user_id = u.id
QUALIFY position <= 100
