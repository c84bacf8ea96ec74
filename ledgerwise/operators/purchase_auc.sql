WITH ranked AS (
    SELECT spend_90_flag, rank() OVER (ORDER BY pred_prob) + (COUNT(*) OVER (PARTITION BY pred_prob) - 1) / 2.0 AS r
    FROM scored_predictions
),
counts AS (
    SELECT COUNT(*) FILTER (WHERE spend_90_flag = 1) AS n_pos,
           COUNT(*) FILTER (WHERE spend_90_flag = 0) AS n_neg,
           SUM(r) FILTER (WHERE spend_90_flag = 1) AS rank_sum
    FROM ranked
)
SELECT n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS auc
FROM counts
