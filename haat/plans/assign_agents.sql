-- Assignment requests: accepted jobs with defaults, or refused with a reason.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'assign_agent' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM r
), p AS (
  SELECT seq, ts, b IS NOT NULL AND json_type(b) = 'OBJECT' AS ok_json,
         CASE WHEN json_type(json_extract(b, '$.agent_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(b, '$.agent_id') AS BIGINT) END AS agent_id,
         CASE WHEN json_type(json_extract(b, '$.order_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN NULLIF(TRY_CAST(json_extract(b, '$.order_id') AS BIGINT), 0) END AS order_id,
         CASE WHEN json_type(json_extract(b, '$.listing_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN NULLIF(TRY_CAST(json_extract(b, '$.listing_id') AS BIGINT), 0) END AS listing_id,
         CASE WHEN json_type(json_extract(b, '$.type')) = 'VARCHAR' THEN json_extract_string(b, '$.type') END AS type,
         CASE WHEN json_type(json_extract(b, '$.earning_amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(b, '$.earning_amount') AS DECIMAL(8,2)) END AS earning_amount
  FROM v
), d AS (
  SELECT *, CASE WHEN NOT COALESCE(ok_json, false) THEN 'bad_json'
                 WHEN agent_id IS NULL OR agent_id NOT IN (SELECT id FROM agents) THEN 'unknown_agent'
                 WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM market_orders) THEN 'unknown_order'
                 WHEN COALESCE(type, '') NOT IN ('', 'delivery', 'pickup', 'both') THEN 'invalid_type' END AS reason
  FROM p
)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN agent_id END AS agent_id,
       CASE WHEN reason IS NULL THEN order_id END AS order_id,
       CASE WHEN reason IS NULL THEN listing_id END AS listing_id,
       CASE WHEN reason IS NULL THEN COALESCE(NULLIF(type, ''), 'delivery') END AS type,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN earning_amount IS NULL OR earning_amount = 0 THEN 25
                                              ELSE earning_amount END AS DECIMAL(8,2)) END AS earning_amount,
       CASE WHEN reason IS NULL THEN ts END AS assigned_at
FROM d
