SELECT customer_id, CAST(SUM(price) AS DOUBLE) AS price_sum,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS price_mean
FROM clean_ledger
WHERE purchase_date <= (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
GROUP BY customer_id
