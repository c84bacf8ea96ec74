SELECT MIN(spend_actual_vs_pred) AS min_residual, MAX(spend_actual_vs_pred) AS max_residual, COUNT(*) AS n
FROM residuals
