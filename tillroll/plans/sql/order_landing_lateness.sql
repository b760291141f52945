-- Lines per UTC landing day and days between order date and landing.
WITH dated AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
         CAST(TRY_STRPTIME(Date, '%Y-%m-%d') AS DATE) AS order_date
  FROM order_files
  WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT landing_date, CAST(landing_date - order_date AS INTEGER) AS days_late, COUNT(*) AS lines
FROM dated
WHERE order_date IS NOT NULL
GROUP BY ALL
