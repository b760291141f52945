-- Sale days whose total is null or negative, with the daily report's figures.
SELECT sale_date AS report_date,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS total_daily_sales,
       COUNT(DISTINCT customer_id) AS unique_customers_count,
       COUNT(transaction_id) AS total_transactions
FROM sale_ledger
GROUP BY sale_date
HAVING SUM(amount) IS NULL OR SUM(amount) < 0
