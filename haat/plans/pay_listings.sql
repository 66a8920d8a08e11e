-- Listings paid by accepted payment requests (last request wins).
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'pay_listing' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT seq, ts,
         CASE WHEN json_type(json_extract(body, '$.listing_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(body, '$.listing_id') AS BIGINT) END AS listing_id,
         CASE WHEN json_type(json_extract(body, '$.payment_ref')) = 'VARCHAR'
              THEN json_extract_string(body, '$.payment_ref') END AS payment_ref,
         CASE WHEN json_type(json_extract(body, '$.paid_amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(body, '$.paid_amount') AS DECIMAL(10,2)) END AS paid_amount
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT listing_id, 'paid' AS status, 'paid' AS payment_status, arg_max(payment_ref, (ts, seq)) AS payment_ref,
       arg_max(paid_amount, (ts, seq)) AS actual_total, max(ts) AS paid_at
FROM p WHERE listing_id IN (SELECT id FROM farmer_listings) GROUP BY listing_id
