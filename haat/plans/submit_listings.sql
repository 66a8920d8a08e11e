-- Farmer sell requests: numbered pending listings with defaults, or refused with a reason.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'submit_listing' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM r
), p AS (
  SELECT seq, ts, actor_id AS user_id, b IS NOT NULL AS ok_json,
         CASE WHEN json_type(json_extract(b, '$.items')) = 'ARRAY' THEN CAST(json_extract(b, '$.items') AS JSON[]) END AS items,
         CASE WHEN json_type(json_extract(b, '$.farmer_mobile')) = 'VARCHAR' THEN json_extract_string(b, '$.farmer_mobile') END AS farmer_mobile,
         CASE WHEN json_type(json_extract(b, '$.district')) = 'VARCHAR' THEN json_extract_string(b, '$.district') END AS district,
         CASE WHEN json_type(json_extract(b, '$.pickup_time')) = 'VARCHAR' THEN json_extract_string(b, '$.pickup_time') END AS pickup_time
  FROM v
), a AS (
  SELECT p.*, COALESCE(len(items), 0) AS n,
         len(list_filter(items, lambda i: json_type(json_extract(i, '$.estimated_amount')) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                          OR json_type(json_extract(i, '$.estimated_amount')) IS NULL)) AS missing,
         list_sum(list_transform(items, lambda i: TRY_CAST(json_extract_string(i, '$.estimated_amount') AS DECIMAL(20,2)))) AS total
  FROM p
), d AS (
  SELECT *, CASE WHEN NOT ok_json THEN 'bad_json' WHEN n = 0 THEN 'no_items' WHEN missing > 0 THEN 'missing_amount'
                 WHEN total >= 100000000 THEN 'amount_too_large' END AS reason
  FROM a
), acc AS (
  SELECT *, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day FROM d WHERE reason IS NULL
), stored AS (
  SELECT split_part(listing_number, '-', 2) AS day, COUNT(*) AS c FROM farmer_listings
  WHERE starts_with(listing_number, 'FARM-') GROUP BY 1
), num AS (
  SELECT acc.seq, acc.day, COALESCE(stored.c, 0) + row_number() OVER (PARTITION BY acc.day ORDER BY acc.ts, acc.seq) AS k
  FROM acc LEFT JOIN stored ON stored.day = acc.day
)
SELECT d.seq, d.user_id, d.reason IS NULL AS accepted, d.reason,
       CASE WHEN num.k IS NOT NULL THEN 'FARM-' || num.day || '-' ||
            CASE WHEN length(CAST(num.k AS VARCHAR)) >= 4 THEN CAST(num.k AS VARCHAR) ELSE lpad(CAST(num.k AS VARCHAR), 4, '0') END
       END AS listing_number,
       CASE WHEN d.reason IS NULL THEN CAST(d.total AS DECIMAL(20,2)) END AS estimated_total,
       CASE WHEN d.reason IS NULL THEN CAST(d.n AS INTEGER) END AS item_count,
       CASE WHEN d.reason IS NULL THEN COALESCE(NULLIF(d.farmer_mobile, ''), u.mobile) END AS farmer_mobile,
       CASE WHEN d.reason IS NULL THEN COALESCE(NULLIF(d.district, ''), 'Gadag') END AS district,
       CASE WHEN d.reason IS NULL THEN COALESCE(NULLIF(d.pickup_time, ''), 'Morning 8AM–11AM') END AS pickup_time
FROM d LEFT JOIN num ON num.seq = d.seq LEFT JOIN app_users u ON u.id = d.user_id
