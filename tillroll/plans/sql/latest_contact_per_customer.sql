-- Each customer's most recent contact (ties: email ascending, nulls last), with its format flag.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email ASC NULLS LAST) AS rn
  FROM customer_contacts
)
SELECT customer_id, email, updated_at,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS is_valid
FROM ranked WHERE rn = 1
