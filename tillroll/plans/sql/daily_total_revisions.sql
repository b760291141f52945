SELECT sale_date, posted_date, lines, change,
       SUM(change) OVER (PARTITION BY sale_date ORDER BY posted_date) AS total_sales
FROM (
    SELECT sale_date, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS posted_date, COUNT(*) AS lines, SUM(amount) AS change
    FROM sale_ledger
    GROUP BY ALL
)
