-- Order documents: customer, address, lines by id and history by time.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), l AS (
  SELECT order_id, list({'id': id, 'product_name': product_name, 'quantity_label': quantity_label,
                         'quantity_kg': quantity_kg, 'unit_price': unit_price, 'total_price': total_price}
                        ORDER BY id) AS items
  FROM (SELECT * FROM market_order_lines QUALIFY row_number() OVER (PARTITION BY id) = 1) GROUP BY order_id
)
SELECT o.id, o.order_number, o.status, o.total_amount, u.name AS customer_name, u.mobile,
       CASE WHEN a.id IS NULL THEN NULL
            ELSE {'address_line1': a.address_line1, 'city': a.city, 'pincode': a.pincode} END AS address,
       COALESCE(l.items, []) AS items,
       COALESCE((SELECT list({'to_status': h.to_status, 'changed_by': h.changed_by, 'note': h.note,
                              'created_at': h.created_at} ORDER BY h.created_at, h.id)
                 FROM (SELECT unnest(o.history) AS h)), []) AS history
FROM o LEFT JOIN app_users u ON u.id = o.user_id
LEFT JOIN l ON l.order_id = o.id
LEFT JOIN LATERAL (SELECT list_filter(u.addresses, lambda x: x.id = o.address_id)[1] AS a) ON true
