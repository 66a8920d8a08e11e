-- Order requests: numbered orders priced from the catalog, or refused for the first failing check.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'place_order' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM r
), p AS (
  SELECT seq, ts, actor_id AS user_id, b IS NOT NULL AS ok_json,
         CASE WHEN json_type(json_extract(b, '$.address_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(b, '$.address_id') AS BIGINT) END AS address_id,
         CASE WHEN json_type(json_extract(b, '$.payment_method')) = 'VARCHAR'
              THEN json_extract_string(b, '$.payment_method') END AS payment_method,
         CASE WHEN json_type(json_extract(b, '$.items')) = 'ARRAY' THEN CAST(json_extract(b, '$.items') AS JSON[]) END AS items
  FROM v
), it AS (
  SELECT seq, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM p WHERE items IS NOT NULL
), f AS (
  SELECT seq, position,
         CASE WHEN json_type(json_extract(item, '$.product_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(item, '$.product_id') AS BIGINT) END AS product_id,
         CASE WHEN json_type(json_extract(item, '$.quantity_option_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(item, '$.quantity_option_id') AS BIGINT) END AS option_id,
         CASE WHEN json_type(json_extract(item, '$.quantity')) = 'VARCHAR' THEN json_extract_string(item, '$.quantity') END AS quantity
  FROM it
), priced AS (
  SELECT f.seq, f.position, pk.price, pk.quantity_kg AS pack_kg, vp.id AS pid, COALESCE(vp.stock.is_available, false) AS avail,
         NULLIF(regexp_extract(f.quantity, '^\s*([+-]?\d+)', 1), '') AS lead
  FROM f LEFT JOIN pack_options pk ON pk.id = f.option_id AND pk.product_id = f.product_id
  LEFT JOIN veg_products vp ON vp.id = pk.product_id AND vp.is_active
), counted AS (
  SELECT *, CASE WHEN lead IS NULL OR TRY_CAST(lead AS DECIMAL(25,0)) = 0 THEN 1 ELSE TRY_CAST(lead AS DECIMAL(25,0)) END AS q FROM priced
), lines AS (
  SELECT seq, position,
         CASE WHEN price IS NULL OR pid IS NULL THEN 'not_found' WHEN NOT avail THEN 'out_of_stock' ELSE 'ok' END AS status,
         TRY_CAST(price * q AS DECIMAL(10,2)) AS line_total,
         TRY_CAST(price * q AS DECIMAL(10,2)) IS NOT NULL AND TRY_CAST(pack_kg * q AS DECIMAL(8,2)) IS NOT NULL AS fits
  FROM counted
), per AS (
  SELECT seq, arg_min(status, position) FILTER (WHERE status <> 'ok') AS bad, COUNT(*) AS n, SUM(line_total) AS subtotal, bool_and(fits) AS fits
  FROM lines GROUP BY seq
), d AS (
  SELECT p.*, per.bad, per.n, per.subtotal, per.fits,
         CASE WHEN NOT p.ok_json THEN 'bad_json'
              WHEN COALESCE(len(p.items), 0) = 0 THEN 'empty_cart'
              WHEN NOT COALESCE(len(list_filter(u.addresses, lambda x: x.id = p.address_id)) > 0, false) THEN 'invalid_address'
              WHEN per.bad IS NOT NULL THEN per.bad
              WHEN NOT per.fits OR TRY_CAST(per.subtotal AS DECIMAL(10,2)) IS NULL THEN 'amount_too_large' END AS reason
  FROM p LEFT JOIN per ON per.seq = p.seq LEFT JOIN app_users u ON u.id = p.user_id
), o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), stored AS (
  SELECT split_part(order_number, '-', 2) AS day, COUNT(*) AS c FROM o WHERE starts_with(order_number, 'H00-') GROUP BY 1
), acc AS (
  SELECT d.seq, strftime(d.ts AT TIME ZONE 'UTC', '%Y%m%d') AS day,
         row_number() OVER (PARTITION BY strftime(d.ts AT TIME ZONE 'UTC', '%Y%m%d') ORDER BY d.ts, d.seq) AS rk
  FROM d WHERE d.reason IS NULL
), num AS (
  SELECT acc.seq, acc.day, COALESCE(stored.c, 0) + acc.rk AS k FROM acc LEFT JOIN stored ON stored.day = acc.day
)
SELECT d.seq, d.user_id, d.reason IS NULL AS accepted, d.reason,
       CASE WHEN num.k IS NOT NULL THEN 'H00-' || num.day || '-' ||
            CASE WHEN length(CAST(num.k AS VARCHAR)) >= 4 THEN CAST(num.k AS VARCHAR) ELSE lpad(CAST(num.k AS VARCHAR), 4, '0') END
       END AS order_number,
       CASE WHEN d.reason IS NULL THEN CAST(d.subtotal AS DECIMAL(20,2)) END AS total_amount,
       CASE WHEN d.reason IS NULL THEN CAST(d.n AS INTEGER) END AS line_count,
       CASE WHEN d.reason IS NULL THEN COALESCE(NULLIF(d.payment_method, ''), 'cod') END AS payment_method
FROM d LEFT JOIN num ON num.seq = d.seq
