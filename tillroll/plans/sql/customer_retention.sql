-- Customers who buy again, by month of first purchase and months since.
WITH bought AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, amount FROM sale_ledger WHERE amount > 0
), firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(28, 2) AS total_sales
FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later
