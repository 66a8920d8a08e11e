-- Add-batch requests: numbered batches with defaults, or refused as malformed.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'add_batch' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM r
), p AS (
  SELECT seq, ts,
         json_type(json_extract(b, '$.product_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(json_extract(b, '$.qty_kg')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(json_extract(b, '$.cost_per_kg')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS ok,
         TRY_CAST(json_extract(b, '$.product_id') AS BIGINT) AS product_id,
         TRY_CAST(json_extract_string(b, '$.qty_kg') AS DOUBLE) AS qty_raw,
         TRY_CAST(json_extract_string(b, '$.cost_per_kg') AS DOUBLE) AS cost_raw,
         json_extract_string(b, '$.qty_kg') AS qty_text, json_extract_string(b, '$.cost_per_kg') AS cost_text,
         CASE WHEN json_type(json_extract(b, '$.source')) = 'VARCHAR' THEN json_extract_string(b, '$.source') END AS source,
         CASE WHEN json_type(json_extract(b, '$.quality_grade')) = 'VARCHAR'
              THEN json_extract_string(b, '$.quality_grade') END AS quality_grade,
         CASE WHEN json_type(json_extract(b, '$.location')) = 'VARCHAR' THEN json_extract_string(b, '$.location') END AS location
  FROM v
), acc AS (
  SELECT *, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day FROM p WHERE COALESCE(ok, false)
), stored AS (
  SELECT split_part(batch_number, '-', 2) AS day, COUNT(*) AS n FROM stock_batches
  WHERE starts_with(batch_number, 'BAT-') GROUP BY 1
), num AS (
  SELECT acc.*, COALESCE(stored.n, 0) + row_number() OVER (PARTITION BY acc.day ORDER BY ts, seq) AS k
  FROM acc LEFT JOIN stored ON stored.day = acc.day
)
SELECT p.seq, COALESCE(p.ok, false) AS accepted, CASE WHEN COALESCE(p.ok, false) THEN NULL ELSE 'malformed' END AS reason,
       num.product_id, CAST(CAST(num.qty_text AS DECIMAL(20,6)) AS DECIMAL(10,2)) AS qty_kg,
       CAST(CAST(num.cost_text AS DECIMAL(20,6)) AS DECIMAL(8,2)) AS cost_per_kg,
       CAST(CAST(num.qty_text AS DECIMAL(20,6)) * CAST(num.cost_text AS DECIMAL(20,6)) AS DECIMAL(10,2)) AS total_cost,
       CASE WHEN num.seq IS NOT NULL THEN COALESCE(NULLIF(num.source, ''), 'farmer') END AS source,
       CASE WHEN num.seq IS NOT NULL THEN COALESCE(NULLIF(num.quality_grade, ''), 'A') END AS quality_grade,
       CASE WHEN num.seq IS NOT NULL THEN COALESCE(NULLIF(num.location, ''), 'Mundargi Hub') END AS location,
       'BAT-' || num.day || '-' || CASE WHEN length(CAST(num.k AS VARCHAR)) >= 3 THEN CAST(num.k AS VARCHAR)
                                        ELSE lpad(CAST(num.k AS VARCHAR), 3, '0') END AS batch_number,
       num.ts AS received_at
FROM p LEFT JOIN num ON num.seq = p.seq
