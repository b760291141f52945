-- Shipped and delivered orders per month and carrier, with percentiles of the time in between.
WITH shipped AS (
  SELECT order_id, min(date) AS shipped_at, arg_min_null(carrier, date) AS carrier
  FROM order_changes WHERE lower(status) = 'shipped' GROUP BY order_id
), orders AS (
  SELECT *, (SELECT min(c.date) FROM order_changes c
             WHERE c.order_id = s.order_id AND lower(c.status) = 'delivered' AND c.date > s.shipped_at) AS delivered_at
  FROM shipped s
), times AS (
  SELECT *, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000 AS hours FROM orders
)
SELECT CAST(date_trunc('month', shipped_at) AS DATE) AS ship_month, carrier, count(*) AS shipped, count(hours) AS delivered,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.95) AS p95_hours
FROM times GROUP BY ALL
