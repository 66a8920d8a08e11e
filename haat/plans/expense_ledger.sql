-- Expenses dated 2024-01-24 to 2024-01-31, newest first.
SELECT id, category, amount, description, paid_to, payment_mode, expense_date, recorded_by,
       CAST(row_number() OVER (ORDER BY expense_date DESC, id DESC) AS INTEGER) AS position
FROM expenses WHERE expense_date BETWEEN DATE '2024-01-24' AND DATE '2024-01-31'
