-- The last accepted edit per listing overwrites its editable fields.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'edit_listing' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM r
), p AS (
  SELECT seq, ts,
         CASE WHEN json_type(json_extract(b, '$.listing_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(b, '$.listing_id') AS BIGINT) END AS listing_id,
         CASE WHEN json_type(json_extract(b, '$.status')) = 'VARCHAR' THEN json_extract_string(b, '$.status') END AS status,
         CASE WHEN json_type(json_extract(b, '$.agent_name')) = 'VARCHAR' THEN json_extract_string(b, '$.agent_name') END AS agent_name,
         CASE WHEN json_type(json_extract(b, '$.agent_mobile')) = 'VARCHAR' THEN json_extract_string(b, '$.agent_mobile') END AS agent_mobile,
         CASE WHEN json_type(json_extract(b, '$.actual_total')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN NULLIF(TRY_CAST(json_extract_string(b, '$.actual_total') AS DECIMAL(10,2)), 0) END AS actual_total,
         CASE WHEN json_type(json_extract(b, '$.pickup_notes')) = 'VARCHAR' THEN json_extract_string(b, '$.pickup_notes') END AS pickup_notes
  FROM v WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
), ok AS (
  SELECT p.* FROM p WHERE listing_id IN (SELECT id FROM farmer_listings)
), last AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ts DESC, seq DESC) = 1
), agg AS (
  SELECT listing_id, COUNT(*) AS edits, max(ts) FILTER (WHERE status = 'collected') AS collected_ts FROM ok GROUP BY listing_id
)
SELECT l.listing_id, l.status, l.agent_name, l.agent_mobile, l.actual_total, l.pickup_notes,
       COALESCE(a.collected_ts, f.collected_at) AS collected_at, a.edits
FROM last l JOIN agg a ON a.listing_id = l.listing_id JOIN farmer_listings f ON f.id = l.listing_id
