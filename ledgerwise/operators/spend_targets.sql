SELECT customer_id, CAST(SUM(price) AS DOUBLE) AS spend_90_total, CAST(1 AS INTEGER) AS spend_90_flag
FROM clean_ledger
WHERE purchase_date > (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
GROUP BY customer_id
