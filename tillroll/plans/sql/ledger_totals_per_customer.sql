-- Ledger totals per customer: exact amount, distinct transactions, lines, first and last sale day.
SELECT customer_id,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS total_amount,
       COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(*) AS lines,
       MIN(sale_date) AS first_sale_date,
       MAX(sale_date) AS last_sale_date
FROM sale_ledger
GROUP BY customer_id
