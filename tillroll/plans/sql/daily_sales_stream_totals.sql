-- Per sale day: exact total, distinct transactions and distinct customers (every day kept).
SELECT sale_date,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS total_sales,
       COUNT(DISTINCT transaction_id) AS total_transactions,
       COUNT(DISTINCT customer_id) AS unique_customers_per_day
FROM sale_ledger
GROUP BY sale_date
