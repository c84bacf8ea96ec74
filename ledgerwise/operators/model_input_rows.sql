SELECT 'spend' AS label_name, customer_id,
       [CAST(recency AS DOUBLE), CAST(frequency AS DOUBLE), price_sum, price_mean] AS features,
       spend_90_total AS label
FROM feature_table
UNION ALL
SELECT 'purchase' AS label_name, customer_id,
       [CAST(recency AS DOUBLE), CAST(frequency AS DOUBLE), price_sum, price_mean] AS features,
       CAST(spend_90_flag AS DOUBLE) AS label
FROM feature_table
