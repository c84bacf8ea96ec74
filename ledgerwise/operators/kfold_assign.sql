SELECT customer_id, CAST(ntile(5) OVER (ORDER BY customer_id) - 1 AS INTEGER) AS fold
FROM feature_table
