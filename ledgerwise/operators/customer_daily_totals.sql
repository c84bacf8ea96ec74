SELECT customer_id, purchase_date, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(price) AS DOUBLE) AS price, COUNT(*) AS purchases
FROM clean_ledger
GROUP BY customer_id, purchase_date
