WITH horizons AS (SELECT * FROM (VALUES (30), (60), (90), (180)) AS v(horizon)),
cuts AS (
    SELECT horizon, CAST((SELECT MAX(purchase_date) FROM clean_ledger) - horizon * INTERVAL 1 DAY AS DATE) AS cutoff
    FROM horizons
),
hist AS (
    SELECT c.horizon, l.customer_id, MAX(l.purchase_date) AS last_date, COUNT(*) AS frequency,
           CAST(SUM(l.price) AS DOUBLE) AS price_sum
    FROM cuts c JOIN clean_ledger l ON l.purchase_date <= c.cutoff
    GROUP BY c.horizon, l.customer_id
),
anchors AS (
    SELECT c.horizon, MAX(l.purchase_date) AS anchor
    FROM cuts c JOIN clean_ledger l ON l.purchase_date <= c.cutoff
    GROUP BY c.horizon
),
hold AS (
    SELECT c.horizon, l.customer_id, CAST(SUM(l.price) AS DOUBLE) AS spend_total
    FROM cuts c JOIN clean_ledger l ON l.purchase_date > c.cutoff
    GROUP BY c.horizon, l.customer_id
)
SELECT CAST(h.horizon AS INTEGER) AS horizon, h.customer_id,
       CAST(date_diff('day', a.anchor, h.last_date) AS BIGINT) AS recency,
       h.frequency, h.price_sum, h.price_sum / h.frequency AS price_mean,
       COALESCE(o.spend_total, 0.0) AS spend_total,
       CAST(CASE WHEN o.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS spend_flag
FROM hist h
JOIN anchors a ON a.horizon = h.horizon
LEFT JOIN hold o ON o.horizon = h.horizon AND o.customer_id = h.customer_id
