SELECT l.customer_id, c.appearance_rank, l.purchase_date, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(SUM(l.price) AS DOUBLE) AS price, COUNT(*) AS purchases
FROM clean_ledger l
JOIN (
    SELECT customer_id, CAST(row_number() OVER (ORDER BY first_txn_id) AS BIGINT) AS appearance_rank
    FROM (SELECT customer_id, MIN(txn_id) AS first_txn_id FROM clean_ledger GROUP BY customer_id) f
) c ON c.customer_id = l.customer_id AND c.appearance_rank <= 10
GROUP BY l.customer_id, c.appearance_rank, l.purchase_date
