-- Rows of the daily report for report dates in March 2024.
SELECT sale_date AS report_date,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS total_daily_sales,
       COUNT(DISTINCT customer_id) AS unique_customers_count,
       COUNT(transaction_id) AS total_transactions
FROM sale_ledger
WHERE sale_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY sale_date
HAVING SUM(amount) >= 0
