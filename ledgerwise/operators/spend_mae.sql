SELECT COUNT(*) AS n, AVG(ABS(spend_90_total - pred_spend)) AS mae FROM scored_predictions
