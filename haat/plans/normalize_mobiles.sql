-- Typed mobiles of login requests and listings in customer and agent forms.
WITH r AS (
  SELECT * FROM app_requests WHERE kind IN ('send_otp', 'verify_otp', 'agent_login')
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), m AS (
  SELECT 'request' AS source, seq AS row_id,
         CASE WHEN json_type(json_extract(body, '$.mobile')) = 'VARCHAR' THEN json_extract_string(body, '$.mobile') END AS raw
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  UNION ALL SELECT 'listing', id, farmer_mobile FROM farmer_listings
), d AS (SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS digits FROM m WHERE raw IS NOT NULL
), f AS (
  SELECT source, row_id, raw,
         CASE WHEN length(digits) = 10 THEN '+91' || digits
              WHEN length(digits) = 12 AND starts_with(digits, '91') THEN '+' || digits ELSE '+' || digits END AS customer_form,
         CASE WHEN length(digits) = 10 THEN '+91' || digits
              WHEN length(digits) = 12 AND starts_with(digits, '91') THEN '+' || digits ELSE raw END AS agent_form
  FROM d
)
SELECT *, length(customer_form) >= 13 AS valid FROM f
