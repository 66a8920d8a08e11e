-- Profile projection of active users.
SELECT id, mobile, name, business_name, business_type, email, is_verified, CAST(len(addresses) AS INTEGER) AS address_count
FROM app_users WHERE is_active
