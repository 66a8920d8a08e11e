-- Every agent with deliveries and earnings of 2024-01-31 and open jobs, available first.
WITH per AS (
  SELECT agent_id,
         COUNT(*) FILTER (WHERE status = 'delivered' AND CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31') AS today_deliveries,
         COALESCE(SUM(earning_amount) FILTER (WHERE status = 'delivered'
                  AND CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-31'), 0) AS today_earnings,
         COUNT(*) FILTER (WHERE status NOT IN ('delivered', 'failed')) AS pending_count
  FROM agent_assignments GROUP BY agent_id
)
SELECT a.id AS agent_id, a.name, a.is_available, COALESCE(p.today_deliveries, 0) AS today_deliveries,
       CAST(COALESCE(p.today_earnings, 0) AS DECIMAL(20,2)) AS today_earnings, COALESCE(p.pending_count, 0) AS pending_count,
       CAST(row_number() OVER (ORDER BY a.is_available DESC, COALESCE(p.today_deliveries, 0) DESC, a.id) AS INTEGER) AS position
FROM agents a LEFT JOIN per p ON p.agent_id = a.id
