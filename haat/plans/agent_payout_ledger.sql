-- Delivered jobs and earnings per agent and week, and the balance owed after each week.
WITH j AS (
  SELECT agent_id, CAST(date_trunc('week', COALESCE(delivered_at, assigned_at) AT TIME ZONE 'UTC') AS DATE) AS week_start,
         earning_amount AS amount, COALESCE(earning_paid, false) AS paid
  FROM agent_assignments WHERE status = 'delivered'
), w AS (
  SELECT agent_id, week_start, COUNT(*) AS jobs, SUM(amount) AS earned, COUNT(*) FILTER (paid) AS paid_jobs,
         COALESCE(SUM(amount) FILTER (paid), 0) AS paid_amount, COUNT(*) FILTER (NOT paid) AS due_jobs,
         COALESCE(SUM(amount) FILTER (NOT paid), 0) AS due_amount
  FROM j GROUP BY ALL
)
SELECT w.agent_id, week_start, name, mobile, jobs, earned, paid_jobs, paid_amount, due_jobs, due_amount,
       SUM(due_amount) OVER (PARTITION BY w.agent_id ORDER BY week_start) AS balance_due
FROM w LEFT JOIN agents a ON a.id = w.agent_id
