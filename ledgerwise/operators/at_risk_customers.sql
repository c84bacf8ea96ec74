SELECT CAST(row_number() OVER (ORDER BY pred_prob DESC, customer_id) AS BIGINT) AS rank,
       customer_id, recency, pred_prob, pred_spend, frequency, spend_90_total
FROM scored_predictions
WHERE recency > -90 AND pred_prob < 0.2
