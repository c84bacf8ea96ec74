SELECT CAST(row_number() OVER (ORDER BY pred_spend DESC, customer_id) AS BIGINT) AS rank,
       customer_id, pred_spend, pred_prob, spend_90_flag, frequency, price_sum
FROM scored_predictions
WHERE spend_90_total = 0
