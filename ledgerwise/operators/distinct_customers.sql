SELECT customer_id, first_txn_id,
       CAST(row_number() OVER (ORDER BY first_txn_id) AS BIGINT) AS appearance_rank
FROM (SELECT customer_id, MIN(txn_id) AS first_txn_id FROM clean_ledger GROUP BY customer_id) f
