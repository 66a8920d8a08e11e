-- Final status per order from accepted admin status requests.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'order_status' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT seq, ts, actor_id,
         CASE WHEN json_type(json_extract(body, '$.status')) = 'VARCHAR' THEN json_extract_string(body, '$.status') END AS status,
         CASE WHEN json_type(json_extract(body, '$.order_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(body, '$.order_id') AS BIGINT) END AS order_id
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), ok AS (
  SELECT p.* FROM p
  WHERE status IN ('placed', 'confirmed', 'processing', 'out_for_delivery', 'delivered', 'cancelled')
    AND order_id IN (SELECT id FROM market_orders)
)
SELECT order_id, arg_max(status, (ts, seq)) AS new_status, COUNT(*) AS changes, max(ts) AS last_changed_at,
       'admin:' || CAST(arg_max(actor_id, (ts, seq)) AS VARCHAR) AS changed_by
FROM ok GROUP BY order_id
