-- Agent counters raised by applied 'delivered' updates of jobs with an order.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'job_status' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM r
), p AS (
  SELECT seq, ts, actor_id,
         CASE WHEN json_type(json_extract(b, '$.assignment_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(b, '$.assignment_id') AS BIGINT) END AS assignment_id,
         CASE WHEN json_type(json_extract(b, '$.status')) = 'VARCHAR' THEN json_extract_string(b, '$.status') END AS status,
         CASE WHEN json_type(json_extract(b, '$.notes')) = 'VARCHAR' THEN json_extract_string(b, '$.notes') END AS notes
  FROM v WHERE b IS NOT NULL
), valid AS (
  SELECT p.*, j.status AS stored_status, j.listing_id, j.order_id, j.earning_amount FROM p
  JOIN agent_assignments j ON j.id = p.assignment_id AND j.agent_id = p.actor_id
  WHERE p.status IN ('accepted', 'en_route', 'arrived', 'picked', 'delivered', 'failed')
), marked AS (
  SELECT *, COALESCE(lag(status) OVER (PARTITION BY assignment_id ORDER BY ts, seq), stored_status) AS before FROM valid
), applied AS (
  SELECT * FROM marked WHERE NOT (status = 'accepted' AND before = 'accepted')
), d AS (
  SELECT actor_id AS agent_id, COUNT(*) AS deliveries, SUM(earning_amount) AS earnings
  FROM applied WHERE status = 'delivered' AND order_id IS NOT NULL GROUP BY actor_id
)
SELECT d.agent_id, d.deliveries, CAST(d.earnings AS DECIMAL(20,2)) AS earnings,
       a.total_deliveries + d.deliveries AS new_total_deliveries, a.today_deliveries + d.deliveries AS new_today_deliveries,
       CAST(a.today_earnings + d.earnings AS DECIMAL(20,2)) AS new_today_earnings
FROM d LEFT JOIN agents a ON a.id = d.agent_id
