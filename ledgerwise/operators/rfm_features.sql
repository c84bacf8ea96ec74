SELECT customer_id, recency, frequency, price_sum, price_mean FROM feature_table
