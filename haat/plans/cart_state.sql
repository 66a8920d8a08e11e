-- Final cart lines folded from add/inc/dec clicks in (ts, seq) order.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'cart' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), c AS (
  SELECT seq, ts,
         CASE WHEN json_type(json_extract(body, '$.cart_id')) = 'VARCHAR' THEN json_extract_string(body, '$.cart_id') END AS cart_id,
         CASE WHEN json_type(json_extract(body, '$.product_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(body, '$.product_id') AS BIGINT) END AS product_id,
         CASE WHEN json_type(json_extract(body, '$.option_id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(body, '$.option_id') AS BIGINT) END AS option_id,
         CASE WHEN json_type(json_extract(body, '$.action')) = 'VARCHAR' THEN json_extract_string(body, '$.action') END AS action
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), first_pack AS (
  SELECT product_id, arg_min(id, (sort_order, id)) AS first_id FROM pack_options GROUP BY product_id
), k AS (
  SELECT c.*, COALESCE(c.option_id, f.first_id) AS opt FROM c LEFT JOIN first_pack f ON f.product_id = c.product_id
), lines AS (
  SELECT cart_id, product_id, opt AS option_id, list(action ORDER BY ts, seq) AS actions
  FROM k WHERE opt IS NOT NULL AND cart_id IS NOT NULL GROUP BY 1, 2, 3
), q AS (
  SELECT cart_id, product_id, option_id,
         list_reduce(list_prepend(0, list_transform(actions, lambda a: CASE a WHEN 'add' THEN 1 WHEN 'inc' THEN 2
                                                                        WHEN 'dec' THEN 3 ELSE 4 END)),
                     lambda acc, a: CASE WHEN a = 1 THEN acc + 1 WHEN a = 2 AND acc > 0 THEN acc + 1
                                         WHEN a = 3 AND acc > 0 THEN acc - 1 ELSE acc END) AS quantity
  FROM lines
)
SELECT cart_id, product_id, option_id, CAST(quantity AS INTEGER) AS quantity FROM q WHERE quantity >= 1
