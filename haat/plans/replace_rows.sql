-- Agents' mobiles brought into standard form where that leaves them unique.
WITH d AS (SELECT id, mobile, regexp_replace(mobile, '[^0-9]', '', 'g') AS digits FROM agents
), f AS (
  SELECT *, CASE WHEN length(digits) = 10 THEN '+91' || digits
                 WHEN length(digits) = 12 AND starts_with(digits, '91') THEN '+' || digits END AS form FROM d
), n AS (SELECT *, form IS NOT NULL AND form <> mobile AND COUNT(*) OVER (PARTITION BY form) = 1 AS replaced FROM f
)
SELECT id AS agent_id, mobile AS old_mobile, CASE WHEN replaced THEN form ELSE mobile END AS mobile, replaced FROM n
