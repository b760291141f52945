-- Every contact row with its address format flag.
SELECT customer_id, email, updated_at,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS is_valid
FROM customer_contacts
