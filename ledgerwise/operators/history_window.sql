SELECT txn_id, customer_id, purchase_date, quantity, price
FROM clean_ledger
WHERE purchase_date <= (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
