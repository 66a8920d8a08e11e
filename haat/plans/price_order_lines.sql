-- Every line of every parseable order request, priced or with its refusal reason.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'place_order' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), arr AS (
  SELECT seq, CAST(json_extract(body, '$.items') AS JSON[]) AS items
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.items')) = 'ARRAY'
), it AS (
  SELECT seq, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM arr
), f AS (
  SELECT seq, position,
         CASE WHEN json_type(json_extract(item, '$.product_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(item, '$.product_id') AS BIGINT) END AS product_id,
         CASE WHEN json_type(json_extract(item, '$.quantity_option_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(item, '$.quantity_option_id') AS BIGINT) END AS quantity_option_id,
         CASE WHEN json_type(json_extract(item, '$.quantity')) = 'VARCHAR'
              THEN json_extract_string(item, '$.quantity') END AS quantity
  FROM it
), j AS (
  SELECT f.*, p.price, p.quantity_kg AS pack_kg, v.id AS pid, COALESCE(v.stock.is_available, false) AS avail,
         NULLIF(regexp_extract(quantity, '^\s*([+-]?\d+)', 1), '') AS lead
  FROM f LEFT JOIN pack_options p ON p.id = f.quantity_option_id AND p.product_id = f.product_id
  LEFT JOIN veg_products v ON v.id = p.product_id AND v.is_active
), s AS (
  SELECT *, CASE WHEN price IS NULL OR pid IS NULL THEN 'not_found' WHEN NOT avail THEN 'out_of_stock' ELSE 'ok' END AS status,
         CASE WHEN lead IS NULL OR TRY_CAST(lead AS DECIMAL(25,0)) = 0 THEN 1 ELSE TRY_CAST(lead AS DECIMAL(25,0)) END AS q
  FROM j
)
SELECT seq, position, product_id, quantity_option_id, status,
       CASE WHEN status = 'ok' THEN TRY_CAST(q AS INTEGER) END AS qty,
       CASE WHEN status = 'ok' THEN price END AS unit_price,
       CASE WHEN status = 'ok' THEN TRY_CAST(price * q AS DECIMAL(20,2)) END AS total_price,
       CASE WHEN status = 'ok' THEN TRY_CAST(pack_kg * q AS DECIMAL(20,2)) END AS quantity_kg
FROM s
