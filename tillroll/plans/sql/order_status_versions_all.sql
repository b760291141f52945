-- Type 2 order history tracking every column: each distinct (order, date) is a version.
WITH changes AS (SELECT DISTINCT order_id, date, status, carrier, _rescued_data FROM order_changes)
SELECT order_id, status, carrier, _rescued_data, date, date AS valid_from,
       lead(date) OVER (PARTITION BY order_id ORDER BY date) AS valid_to
FROM changes
