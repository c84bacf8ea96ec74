SELECT customer_id, spend_90_total, pred_spend, pred_prob, spend_actual_vs_pred
FROM residuals WHERE spend_actual_vs_pred <= -100
