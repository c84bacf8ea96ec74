SELECT customer_id, recency, frequency, price_sum, price_mean, spend_90_total, spend_90_flag,
       pred_spend, pred_prob, spend_actual_vs_pred
FROM residuals WHERE spend_actual_vs_pred <= 0
