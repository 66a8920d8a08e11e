-- Stored day-sequence numbers beside the numbers they should carry.
WITH o AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY id) = 1
), s AS (
  SELECT 'market_orders' AS table_name, id, order_number AS num, created_at AS t, 4 AS width FROM o
  UNION ALL SELECT 'farmer_listings', id, listing_number, created_at, 4 FROM farmer_listings
  UNION ALL SELECT 'stock_batches', id, batch_number, received_at, 3 FROM stock_batches
), k AS (
  SELECT *, split_part(num, '-', 1) AS prefix, strftime(t AT TIME ZONE 'UTC', '%Y%m%d') AS day FROM s
), r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, prefix, day ORDER BY t, id) AS n FROM k
)
SELECT table_name, id AS row_id, num AS stored_number,
       prefix || '-' || day || '-' || CASE WHEN length(CAST(n AS VARCHAR)) >= width THEN CAST(n AS VARCHAR)
                                           ELSE lpad(CAST(n AS VARCHAR), width, '0') END AS expected_number,
       num = prefix || '-' || day || '-' || CASE WHEN length(CAST(n AS VARCHAR)) >= width THEN CAST(n AS VARCHAR)
                                                 ELSE lpad(CAST(n AS VARCHAR), width, '0') END AS matches
FROM r
