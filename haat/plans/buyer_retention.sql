-- Weekly cohorts of buyers and their later orders.
WITH o AS (
  SELECT user_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week, total_amount
  FROM (SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) WHERE status <> 'cancelled'
), f AS (SELECT user_id, MIN(week) AS cohort_week FROM o GROUP BY user_id
), n AS (SELECT cohort_week, COUNT(*) AS buyers FROM f GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_since, any_value(buyers) AS buyers,
       COUNT(DISTINCT user_id) AS active, SUM(total_amount) AS revenue,
       COUNT(DISTINCT user_id) / any_value(buyers) AS share
FROM o JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week
