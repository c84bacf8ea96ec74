SELECT customer_id, COUNT(*) AS frequency
FROM clean_ledger
WHERE purchase_date <= (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
GROUP BY customer_id
