-- One finance row per UTC day from 2023-11-03 to 2024-01-31 on which some row counts.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), d AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN status <> 'cancelled' THEN 1 ELSE 0 END AS total_orders,
         CASE WHEN status <> 'cancelled' THEN total_amount ELSE 0 END AS order_revenue,
         0 AS farmer_payouts, 0 AS agent_payouts, 0 AS total_expenses,
         CASE WHEN payment_status = 'paid' AND payment_method = 'cod' THEN total_amount ELSE 0 END AS cod_collected,
         CASE WHEN payment_status = 'paid' AND payment_method = 'upi' THEN total_amount ELSE 0 END AS upi_received,
         0 AS farmer_listings
  FROM o WHERE status <> 'cancelled' OR (payment_status = 'paid' AND payment_method IN ('cod', 'upi'))
  UNION ALL
  SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE), 0, 0, COALESCE(actual_total, 0), 0, 0, 0, 0, 0
  FROM farmer_listings WHERE paid_at IS NOT NULL
  UNION ALL
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), 0, 0, 0, 0, 0, 0, 0, 1 FROM farmer_listings
  UNION ALL
  SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE), 0, 0, 0, earning_amount, 0, 0, 0, 0
  FROM agent_assignments WHERE status = 'delivered' AND delivered_at IS NOT NULL
  UNION ALL
  SELECT expense_date, 0, 0, 0, 0, amount, 0, 0, 0 FROM expenses
), g AS (
  SELECT day AS summary_date, SUM(total_orders) AS total_orders, SUM(order_revenue) AS order_revenue,
         SUM(farmer_payouts) AS farmer_payouts, SUM(agent_payouts) AS agent_payouts,
         SUM(total_expenses) AS total_expenses, SUM(cod_collected) AS cod_collected,
         SUM(upi_received) AS upi_received, SUM(farmer_listings) AS farmer_listings
  FROM d WHERE day BETWEEN DATE '2023-11-03' AND DATE '2024-01-31' GROUP BY day
)
SELECT summary_date, CAST(total_orders AS BIGINT) AS total_orders, CAST(order_revenue AS DECIMAL(20,2)) AS order_revenue,
       CAST(farmer_payouts AS DECIMAL(20,2)) AS farmer_payouts, CAST(agent_payouts AS DECIMAL(20,2)) AS agent_payouts,
       CAST(total_expenses AS DECIMAL(20,2)) AS total_expenses,
       CAST(order_revenue - farmer_payouts - agent_payouts - total_expenses AS DECIMAL(23,2)) AS gross_profit,
       CAST(order_revenue - farmer_payouts - agent_payouts - total_expenses AS DECIMAL(23,2)) AS net_profit,
       CAST(cod_collected AS DECIMAL(20,2)) AS cod_collected, CAST(upi_received AS DECIMAL(20,2)) AS upi_received,
       CAST(farmer_listings AS BIGINT) AS farmer_listings
FROM g
