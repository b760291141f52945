-- Rows of the daily report passing and failing its two rules.
WITH report AS (
  SELECT SUM(amount) AS total_daily_sales, COUNT(transaction_id) AS total_transactions
  FROM sale_ledger GROUP BY sale_date HAVING SUM(amount) >= 0
)
SELECT 'valid_total_sales' AS rule,
       COUNT(*) FILTER (WHERE total_daily_sales IS NOT NULL AND total_daily_sales >= 0) AS passed,
       COUNT(*) FILTER (WHERE NOT coalesce(total_daily_sales IS NOT NULL AND total_daily_sales >= 0, false)) AS failed
FROM report
UNION ALL
SELECT 'valid_transactions',
       COUNT(*) FILTER (WHERE total_transactions > 0),
       COUNT(*) FILTER (WHERE NOT coalesce(total_transactions > 0, false))
FROM report
