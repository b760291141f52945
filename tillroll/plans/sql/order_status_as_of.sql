-- Each order's status and carrier as of 2024-06-30 23:59:59 UTC, from its type 2 history.
WITH history AS (
WITH changes AS (SELECT DISTINCT order_id, date, status, carrier, _rescued_data FROM order_changes),
flagged AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL
                   OR status IS DISTINCT FROM lag(status) OVER w
                   OR carrier IS DISTINCT FROM lag(carrier) OVER w THEN 1 ELSE 0 END AS opens
  FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY date)
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY order_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS version
  FROM flagged
), versions AS (
  SELECT order_id, version, arg_min_null(status, date) AS status, arg_min_null(carrier, date) AS carrier,
         arg_max_null(_rescued_data, date) AS _rescued_data, MAX(date) AS date, MIN(date) AS valid_from
  FROM numbered GROUP BY order_id, version
)
SELECT order_id, status, carrier, _rescued_data, date, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM versions
)
SELECT order_id, status, carrier, valid_from FROM history
WHERE valid_from <= TIMESTAMPTZ '2024-06-30 23:59:59+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-06-30 23:59:59+00')
