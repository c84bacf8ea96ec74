SELECT customer_id, txn_id AS first_txn_id, purchase_date AS first_date, quantity, price
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date, txn_id) AS rn
    FROM clean_ledger
) r
WHERE rn = 1
