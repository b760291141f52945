-- Latest landed row per order id (typed), ties by the other columns ascending, nulls last.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(OrderId), '[+-]?[0-9]+') THEN TRY_CAST(trim(OrderId) AS INTEGER) END AS order_id,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(Date, '%Y-%m-%d') AS DATE) END AS order_date,
         Product AS product, Category AS category,
         CASE WHEN regexp_full_match(Price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(Price AS FLOAT) END AS price,
         CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(Revenue, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(Revenue AS FLOAT) END AS revenue
  FROM order_files
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST,
         product ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST,
         quantity ASC NULLS LAST, revenue ASC NULLS LAST) AS rn
  FROM typed WHERE order_id IS NOT NULL
)
SELECT order_id, order_date, product, category, price, quantity, revenue FROM ranked WHERE rn = 1
