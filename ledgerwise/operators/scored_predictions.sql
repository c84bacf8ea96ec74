SELECT f.*, s.pred_spend, s.pred_prob
FROM feature_table f
JOIN customer_scores s ON s.customer_id = f.customer_id
