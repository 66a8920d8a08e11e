-- Per user the latest profile edit, missing fields as null.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'edit_profile' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT seq, ts, actor_id,
         CASE WHEN json_type(json_extract(body, '$.name')) = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
         CASE WHEN json_type(json_extract(body, '$.business_name')) = 'VARCHAR'
              THEN json_extract_string(body, '$.business_name') END AS business_name,
         CASE WHEN json_type(json_extract(body, '$.business_type')) = 'VARCHAR'
              THEN json_extract_string(body, '$.business_type') END AS business_type,
         CASE WHEN json_type(json_extract(body, '$.email')) = 'VARCHAR' THEN json_extract_string(body, '$.email') END AS email
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND actor_id IN (SELECT id FROM app_users)
)
SELECT actor_id AS user_id, name, business_name, business_type, email, ts AS updated_at
FROM p QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY ts DESC, seq DESC) = 1
