WITH text_ledger AS (
    SELECT line_id, customer_id, purchase_date, price FROM parsed_lines
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
),
cut AS (SELECT MAX(purchase_date) - INTERVAL 90 DAY AS cutoff FROM text_ledger),
hist AS (
    SELECT customer_id, MAX(purchase_date) AS last_date, COUNT(*) AS frequency, CAST(SUM(price) AS DOUBLE) AS price_sum
    FROM text_ledger WHERE purchase_date <= (SELECT cutoff FROM cut) GROUP BY customer_id
),
hold AS (
    SELECT customer_id, CAST(SUM(price) AS DOUBLE) AS spend_90_total
    FROM text_ledger WHERE purchase_date > (SELECT cutoff FROM cut) GROUP BY customer_id
)
SELECT h.customer_id,
       CAST(date_diff('day', (SELECT MAX(last_date) FROM hist), h.last_date) AS BIGINT) AS recency,
       h.frequency, h.price_sum, h.price_sum / h.frequency AS price_mean,
       COALESCE(o.spend_90_total, 0.0) AS spend_90_total,
       CAST(CASE WHEN o.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS spend_90_flag
FROM hist h LEFT JOIN hold o ON o.customer_id = h.customer_id
