-- Paid listings: payout against weighed kilograms at the agreed prices.
WITH w AS (
  SELECT id, COALESCE(SUM(round(i.actual_qty_kg * i.price_per_kg, 2)), 0) AS total, COUNT(i.actual_qty_kg) AS weighed
  FROM (SELECT id, unnest(items) AS i FROM farmer_listings) GROUP BY id
), p AS (
  SELECT f.id AS listing_id, user_id, COALESCE(w.total, 0) AS weighed_total, COALESCE(actual_total, 0) AS paid_total,
         COALESCE(w.weighed, 0) AS weighed
  FROM farmer_listings f LEFT JOIN w ON w.id = f.id WHERE payment_status = 'paid'
)
SELECT listing_id, user_id, weighed_total, paid_total, paid_total - weighed_total AS difference,
       CASE WHEN weighed = 0 THEN 'not_weighed' WHEN paid_total = weighed_total THEN 'exact'
            WHEN paid_total > weighed_total THEN 'overpaid' ELSE 'underpaid' END AS verdict
FROM p
