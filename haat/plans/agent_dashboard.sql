-- Per active agent: open jobs, deliveries of 2024-01-31 and of the 7 days before 2024-01-31 23:59:59.
WITH per AS (
  SELECT agent_id,
         COUNT(*) FILTER (WHERE status NOT IN ('delivered', 'failed')) AS pending,
         COUNT(*) FILTER (WHERE status = 'delivered'
             AND CAST(COALESCE(delivered_at, assigned_at) AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31') AS today_deliveries,
         COALESCE(SUM(earning_amount) FILTER (WHERE status = 'delivered'
             AND CAST(COALESCE(delivered_at, assigned_at) AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31'), 0) AS today_earnings,
         COUNT(*) FILTER (WHERE status = 'delivered' AND delivered_at >= TIMESTAMPTZ '2024-01-24 23:59:59+00') AS week_deliveries,
         COALESCE(SUM(earning_amount) FILTER (WHERE status = 'delivered'
             AND delivered_at >= TIMESTAMPTZ '2024-01-24 23:59:59+00'), 0) AS week_earnings
  FROM agent_assignments GROUP BY agent_id
)
SELECT a.id AS agent_id, COALESCE(p.pending, 0) AS pending, COALESCE(p.today_deliveries, 0) AS today_deliveries,
       CAST(COALESCE(p.today_earnings, 0) AS DECIMAL(20,2)) AS today_earnings, COALESCE(p.week_deliveries, 0) AS week_deliveries,
       CAST(COALESCE(p.week_earnings, 0) AS DECIMAL(20,2)) AS week_earnings, a.total_deliveries, a.rating, a.zone, a.is_available
FROM agents a LEFT JOIN per p ON p.agent_id = a.id
WHERE a.is_active
