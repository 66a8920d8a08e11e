-- Profit and loss for January 2024 in one row, with per-category and per-day breakdowns.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), c AS (
  SELECT * FROM o WHERE status <> 'cancelled'
    AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), rev AS (
  SELECT COALESCE(SUM(total_amount), 0) AS revenue,
         COALESCE(SUM(CASE WHEN payment_method = 'cod' THEN total_amount END), 0) AS cod_revenue,
         COALESCE(SUM(CASE WHEN payment_method = 'upi' THEN total_amount END), 0) AS upi_revenue,
         COUNT(*) AS order_count,
         COALESCE(SUM(CASE WHEN status = 'delivered' THEN total_amount END), 0) AS collected_revenue
  FROM c
), farm AS (
  SELECT COALESCE(SUM(actual_total), 0) AS farmer_payouts, COUNT(*) AS listings_paid FROM farmer_listings
  WHERE payment_status = 'paid'
    AND CAST(paid_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), agent AS (
  SELECT COALESCE(SUM(earning_amount), 0) AS agent_payouts FROM agent_assignments
  WHERE status = 'delivered'
    AND CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), exp AS (
  SELECT COALESCE(SUM(amount), 0) AS total_expenses FROM expenses
  WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), by_cat AS (
  SELECT category, CAST(SUM(amount) AS DECIMAL(20,2)) AS total FROM expenses
  WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY category
), by_day AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS orders,
         CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM c GROUP BY 1
)
SELECT CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(cod_revenue AS DECIMAL(20,2)) AS cod_revenue,
       CAST(upi_revenue AS DECIMAL(20,2)) AS upi_revenue, order_count,
       CAST(collected_revenue AS DECIMAL(20,2)) AS collected_revenue,
       CAST(farmer_payouts AS DECIMAL(20,2)) AS farmer_payouts, listings_paid,
       CAST(agent_payouts AS DECIMAL(20,2)) AS agent_payouts, CAST(total_expenses AS DECIMAL(20,2)) AS total_expenses,
       CAST(revenue - farmer_payouts - agent_payouts - total_expenses AS DECIMAL(23,2)) AS gross_profit,
       COALESCE((SELECT list({'category': category, 'total': total} ORDER BY category) FROM by_cat), []) AS expense_breakdown,
       COALESCE((SELECT list({'date': date, 'orders': orders, 'revenue': revenue} ORDER BY date) FROM by_day), []) AS daily_breakdown
FROM rev, farm, agent, exp
