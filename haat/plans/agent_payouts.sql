-- Earnings of jobs delivered in January 2024.
SELECT CAST(COALESCE(SUM(earning_amount), 0) AS DECIMAL(20,2)) AS total
FROM agent_assignments
WHERE status = 'delivered'
  AND CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
