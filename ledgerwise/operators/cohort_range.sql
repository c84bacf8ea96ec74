SELECT MIN(first_date) AS earliest_first_date, MAX(first_date) AS latest_first_date
FROM (SELECT customer_id, MIN(purchase_date) AS first_date FROM clean_ledger GROUP BY customer_id) f
