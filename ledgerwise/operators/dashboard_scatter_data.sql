SELECT customer_id, frequency, pred_prob, spend_actual_vs_pred, spend_90_total, pred_spend
FROM residuals WHERE spend_actual_vs_pred <= (SELECT MAX(spend_actual_vs_pred) FROM residuals)
