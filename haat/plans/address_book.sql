-- Every user's addresses, default first, then newest id.
WITH a AS (SELECT id AS user_id, unnest(addresses) AS a FROM app_users)
SELECT user_id, a.id AS address_id, a.label, a.contact_name, a.address_line1, a.city, a.is_default,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY a.is_default DESC, a.id DESC) AS INTEGER) AS position
FROM a
