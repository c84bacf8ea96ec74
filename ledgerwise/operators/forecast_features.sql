SELECT customer_id,
       CAST(date_diff('day', (SELECT MAX(purchase_date) FROM clean_ledger), MAX(purchase_date)) AS BIGINT) AS recency,
       COUNT(*) AS frequency,
       CAST(SUM(price) AS DOUBLE) AS price_sum,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS price_mean
FROM clean_ledger
GROUP BY customer_id
