-- Add-expense requests: accepted with defaults, or refused with a reason.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'add_expense' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM r
), p AS (
  SELECT seq, ts, actor_id, b IS NOT NULL AND json_type(b) = 'OBJECT' AS ok_json,
         CASE WHEN json_type(json_extract(b, '$.category')) = 'VARCHAR' THEN json_extract_string(b, '$.category') END AS category,
         TRY_CAST(json_extract_string(b, '$.amount') AS DECIMAL(10,2)) AS amount,
         CASE WHEN json_type(json_extract(b, '$.description')) = 'VARCHAR'
              THEN json_extract_string(b, '$.description') END AS description,
         CASE WHEN json_type(json_extract(b, '$.payment_mode')) = 'VARCHAR'
              THEN json_extract_string(b, '$.payment_mode') END AS payment_mode,
         CASE WHEN json_type(json_extract(b, '$.expense_date')) = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(b, '$.expense_date') AS DATE) END AS expense_date
  FROM v
), d AS (
  SELECT *, CASE WHEN NOT COALESCE(ok_json, false) THEN 'bad_json'
                 WHEN category IS NULL OR category = '' OR amount IS NULL OR amount = 0
                      OR description IS NULL OR description = '' THEN 'missing_field' END AS reason
  FROM p
)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN amount END AS amount,
       CASE WHEN reason IS NULL THEN COALESCE(NULLIF(payment_mode, ''), 'cash') END AS payment_mode,
       CASE WHEN reason IS NULL THEN COALESCE(expense_date, CAST(ts AT TIME ZONE 'UTC' AS DATE)) END AS expense_date,
       CASE WHEN reason IS NULL THEN 'admin:' || CAST(actor_id AS VARCHAR) END AS recorded_by
FROM d
