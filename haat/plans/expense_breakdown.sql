-- Expense total per category in January 2024.
SELECT category, CAST(SUM(amount) AS DECIMAL(20,2)) AS total
FROM expenses WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY category
