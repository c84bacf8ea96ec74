SELECT CAST(LEAST(floor(pred_prob * 10), 9) AS INTEGER) AS band,
       COUNT(*) AS customers, AVG(pred_prob) AS mean_prob,
       AVG(CAST(spend_90_flag AS DOUBLE)) AS buy_rate, CAST(SUM(CAST(spend_90_total AS DECIMAL(28, 2))) AS DOUBLE) / COUNT(*) AS mean_spend
FROM scored_predictions
GROUP BY 1
