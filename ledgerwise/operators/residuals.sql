SELECT *, spend_90_total - pred_spend AS spend_actual_vs_pred
FROM scored_predictions
