SELECT customer_id, purchase_date AS valid_from,
       CAST(LEAD(purchase_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       CAST(SUM(n) OVER w AS BIGINT) AS purchases, CAST(SUM(paid) OVER w AS DOUBLE) AS spend
FROM (SELECT customer_id, purchase_date, COUNT(*) AS n, SUM(price) AS paid FROM clean_ledger GROUP BY ALL)
WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date)
