SELECT customer_id, recency, frequency, price_sum, price_mean, spend_90_total, spend_90_flag, pred_spend, pred_prob
FROM scored_predictions
