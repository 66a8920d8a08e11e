-- Agents' job status updates applied in (ts, seq) order; final state of each job with an applied update.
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
  SELECT p.*, j.status AS stored_status FROM p
  JOIN agent_assignments j ON j.id = p.assignment_id AND j.agent_id = p.actor_id
  WHERE p.status IN ('accepted', 'en_route', 'arrived', 'picked', 'delivered', 'failed')
), marked AS (
  SELECT *, COALESCE(lag(status) OVER (PARTITION BY assignment_id ORDER BY ts, seq), stored_status) AS before FROM valid
), applied AS (
  SELECT * FROM marked WHERE NOT (status = 'accepted' AND before = 'accepted')
), per AS (
  SELECT assignment_id, arg_max(status, (ts, seq)) AS status,
         arg_max(notes, (ts, seq)) FILTER (WHERE notes IS NOT NULL AND notes <> '') AS notes,
         max(ts) FILTER (WHERE status = 'accepted') AS acc, max(ts) FILTER (WHERE status = 'picked') AS pick,
         max(ts) FILTER (WHERE status = 'delivered') AS del, COUNT(*) AS applied
  FROM applied GROUP BY assignment_id
)
SELECT j.id AS assignment_id, j.agent_id, per.status, COALESCE(per.notes, j.agent_notes) AS agent_notes,
       COALESCE(per.acc, j.accepted_at) AS accepted_at, COALESCE(per.pick, j.picked_at) AS picked_at,
       COALESCE(per.del, j.delivered_at) AS delivered_at, per.applied
FROM per JOIN agent_assignments j ON j.id = per.assignment_id
