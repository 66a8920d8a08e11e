-- Paid listings with paid_at on a UTC day in January 2024.
SELECT CAST(COALESCE(SUM(actual_total), 0) AS DECIMAL(20,2)) AS total_paid, COUNT(*) AS listings_paid
FROM farmer_listings
WHERE payment_status = 'paid'
  AND CAST(paid_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
