-- The daily finance measures from 2023-11-03 to 2024-01-31 per zone of the agent concerned.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), j AS (SELECT a.*, g.zone FROM agent_assignments a LEFT JOIN agents g ON g.id = a.agent_id
), jo AS (
  SELECT order_id, zone FROM j WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY assigned_at DESC, id DESC) = 1
), jl AS (
  SELECT listing_id, zone FROM j WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY assigned_at DESC, id DESC) = 1
), l AS (SELECT f.*, jl.zone FROM farmer_listings f LEFT JOIN jl ON jl.listing_id = f.id
), d AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, zone, CAST(status <> 'cancelled' AS INT) AS orders,
         CASE WHEN status <> 'cancelled' THEN total_amount ELSE 0 END AS revenue, 0 AS farmers, 0 AS agents, 0 AS expenses,
         CASE WHEN payment_status = 'paid' AND payment_method = 'cod' THEN total_amount ELSE 0 END AS cod,
         CASE WHEN payment_status = 'paid' AND payment_method = 'upi' THEN total_amount ELSE 0 END AS upi, 0 AS listings
  FROM o LEFT JOIN jo ON jo.order_id = o.id
  WHERE status <> 'cancelled' OR (payment_status = 'paid' AND payment_method IN ('cod', 'upi'))
  UNION ALL SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE), zone, 0, 0, COALESCE(actual_total, 0), 0, 0, 0, 0, 0
  FROM l WHERE paid_at IS NOT NULL
  UNION ALL SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), zone, 0, 0, 0, 0, 0, 0, 0, 1 FROM l
  UNION ALL SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE), zone, 0, 0, 0, earning_amount, 0, 0, 0, 0
  FROM j WHERE status = 'delivered' AND delivered_at IS NOT NULL
  UNION ALL SELECT expense_date, NULL, 0, 0, 0, 0, amount, 0, 0, 0 FROM expenses
)
SELECT day AS summary_date, zone, CAST(SUM(orders) AS BIGINT) AS total_orders, SUM(revenue) AS order_revenue,
       SUM(farmers) AS farmer_payouts, SUM(agents) AS agent_payouts, SUM(expenses) AS total_expenses,
       SUM(revenue - farmers - agents - expenses) AS gross_profit, SUM(revenue - farmers - agents - expenses) AS net_profit,
       SUM(cod) AS cod_collected, SUM(upi) AS upi_received, CAST(SUM(listings) AS BIGINT) AS farmer_listings
FROM d WHERE day BETWEEN DATE '2023-11-03' AND DATE '2024-01-31' GROUP BY day, zone
