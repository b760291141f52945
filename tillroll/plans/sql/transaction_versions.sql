-- Type 2 history of transaction country and payment method by parsed transaction date.
WITH typed AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(trim(TransactionID), '[+-]?[0-9]+') THEN TRY_CAST(trim(TransactionID) AS INTEGER) END AS transaction_id,
         Country AS country, PaymentMethod AS payment_method,
         CASE WHEN regexp_full_match(TransactionDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(TransactionDate, '%d-%m-%Y') AS DATE) END AS d
  FROM transaction_files
), one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, d ORDER BY country ASC NULLS LAST, payment_method ASC NULLS LAST) AS rn
    FROM typed WHERE transaction_id IS NOT NULL AND d IS NOT NULL) WHERE rn = 1
), flagged AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR country IS DISTINCT FROM lag(country) OVER w
                   OR payment_method IS DISTINCT FROM lag(payment_method) OVER w THEN 1 ELSE 0 END AS opens
  FROM one WINDOW w AS (PARTITION BY transaction_id ORDER BY d)
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY transaction_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS version FROM flagged
), versions AS (
  SELECT transaction_id, version, arg_min_null(country, d) AS country, arg_min_null(payment_method, d) AS payment_method,
         MIN(d) AS valid_from
  FROM numbered GROUP BY transaction_id, version
)
SELECT transaction_id, country, payment_method, valid_from,
       lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY valid_from) AS valid_to
FROM versions
