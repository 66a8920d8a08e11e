-- Trimmed lower-case email, first name, local mobile.
SELECT id AS user_id, lower(trim(email)) AS email_clean,
       CASE WHEN name IS NULL THEN NULL WHEN strpos(name, ' ') = 0 THEN name ELSE substr(name, 1, strpos(name, ' ') - 1) END AS first_name,
       CASE WHEN starts_with(mobile, '+91') THEN substr(mobile, 4) ELSE mobile END AS local_mobile
FROM app_users
