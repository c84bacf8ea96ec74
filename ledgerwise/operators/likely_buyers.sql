SELECT CAST(row_number() OVER (ORDER BY pred_prob DESC, customer_id) AS BIGINT) AS rank,
       customer_id, pred_prob, pred_spend, recency, frequency, spend_90_total
FROM scored_predictions
