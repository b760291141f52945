-- Products held together by at least ten orders, in any spelling.
WITH held AS (
  SELECT DISTINCT TRY_CAST(trim(OrderId) AS INTEGER) AS order_id,
         trim(regexp_replace(nfc_normalize(lower(Product)), '[\s\pZ]+', ' ', 'g')) AS product
  FROM order_files
  WHERE Product IS NOT NULL AND regexp_full_match(trim(OrderId), '[+-]?[0-9]+') AND TRY_CAST(trim(OrderId) AS INTEGER) IS NOT NULL
), counted AS (SELECT product, count(*) AS orders FROM held GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL HAVING count(*) >= 10
)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs p JOIN counted a ON a.product = product_a JOIN counted b ON b.product = product_b
