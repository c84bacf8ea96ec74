WITH history AS (
    SELECT * FROM clean_ledger
    WHERE purchase_date <= (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
)
SELECT customer_id,
       CAST(date_diff('day', (SELECT MAX(purchase_date) FROM history), MAX(purchase_date)) AS BIGINT) AS recency
FROM history
GROUP BY customer_id
