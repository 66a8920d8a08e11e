-- Expenses booked in January 2024.
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
FROM expenses WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
