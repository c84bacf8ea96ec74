SELECT h.customer_id,
       CAST(date_diff('day', a.anchor, h.last_date) AS BIGINT) AS recency,
       h.frequency,
       h.price_sum,
       h.price_sum / h.frequency AS price_mean,
       COALESCE(t.spend_90_total, 0.0) AS spend_90_total,
       CAST(COALESCE(t.spend_90_flag, 0) AS INTEGER) AS spend_90_flag
FROM (
    SELECT customer_id, MAX(purchase_date) AS last_date, COUNT(*) AS frequency,
           CAST(SUM(price) AS DOUBLE) AS price_sum
    FROM clean_ledger
    WHERE purchase_date <= (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
    GROUP BY customer_id
) h
CROSS JOIN (
    SELECT MAX(purchase_date) AS anchor FROM clean_ledger
    WHERE purchase_date <= (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
) a
LEFT JOIN (
    SELECT customer_id, CAST(SUM(price) AS DOUBLE) AS spend_90_total, 1 AS spend_90_flag
    FROM clean_ledger
    WHERE purchase_date > (SELECT MAX(purchase_date) - INTERVAL 90 DAY FROM clean_ledger)
    GROUP BY customer_id
) t ON t.customer_id = h.customer_id
