SELECT s.segment,
       COUNT(p.customer_id) AS customers,
       COALESCE(SUM(p.pred_spend), 0.0) AS pred_spend_sum,
       COALESCE(SUM(p.spend_90_total), 0.0) AS spend_90_sum,
       AVG(p.pred_prob) AS mean_prob
FROM (VALUES ('likely_buyers'), ('at_risk'), ('missed')) AS s(segment)
LEFT JOIN scored_predictions p ON
     (s.segment = 'likely_buyers' AND p.pred_prob >= 0.5)
  OR (s.segment = 'at_risk' AND p.recency > -90 AND p.pred_prob < 0.2)
  OR (s.segment = 'missed' AND p.spend_90_total = 0)
GROUP BY s.segment
