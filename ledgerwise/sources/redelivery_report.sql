SELECT txn_id,
       COUNT(*) AS deliveries,
       MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT (customer_id, date_code, quantity, price)) > 1 AS content_differs
FROM purchases
GROUP BY txn_id
HAVING COUNT(*) >= 2
