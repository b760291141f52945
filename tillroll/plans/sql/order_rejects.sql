-- Order lines without a usable id or date, with the rules they fail.
WITH typed AS (
  SELECT source_file, line_no, OrderId, Date,
         CASE WHEN regexp_full_match(trim(OrderId), '[+-]?[0-9]+') THEN TRY_CAST(trim(OrderId) AS INTEGER) END AS order_id,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(Date, '%Y-%m-%d') END AS order_date
  FROM order_files
)
SELECT source_file, line_no, OrderId, Date,
       concat_ws(',', CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
                      CASE WHEN order_date IS NULL THEN 'valid_order_date' END) AS failed_rules
FROM typed
WHERE order_id IS NULL OR order_date IS NULL
