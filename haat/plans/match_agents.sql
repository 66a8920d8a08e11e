-- Agent logins resolved to one active agent by normalised, else raw, mobile.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'agent_login' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT seq, CASE WHEN json_type(json_extract(body, '$.mobile')) = 'VARCHAR'
                   THEN json_extract_string(body, '$.mobile') END AS raw_mobile
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), n AS (
  SELECT seq, raw_mobile, regexp_replace(raw_mobile, '[^0-9]', '', 'g') AS d FROM p
), f AS (
  SELECT seq, raw_mobile,
         CASE WHEN raw_mobile IS NULL THEN NULL WHEN length(d) = 10 THEN '+91' || d
              WHEN length(d) = 12 AND starts_with(d, '91') THEN '+' || d ELSE raw_mobile END AS normalized
  FROM n
), m AS (
  SELECT f.seq, a.id AS agent_id, CASE WHEN a.mobile = f.normalized THEN 1 ELSE 2 END AS rank
  FROM f JOIN agents a ON a.is_active AND (a.mobile = f.normalized OR a.mobile = f.raw_mobile)
), best AS (
  SELECT seq, arg_min(agent_id, (rank, agent_id)) AS agent_id, min(rank) AS rank FROM m GROUP BY seq
)
SELECT f.seq, f.raw_mobile, f.normalized, best.agent_id,
       CASE best.rank WHEN 1 THEN 'normalized' WHEN 2 THEN 'raw' END AS matched_by
FROM f LEFT JOIN best ON best.seq = f.seq
