SELECT customer_id, spend_90_flag,
       CAST(ntile(5) OVER (PARTITION BY spend_90_flag ORDER BY customer_id) - 1 AS INTEGER) AS fold
FROM feature_table
