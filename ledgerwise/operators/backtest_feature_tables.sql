WITH origins AS (SELECT * FROM (VALUES (0), (1), (2), (3)) AS v(origin)),
cuts AS (
    SELECT origin,
           CAST((SELECT MAX(purchase_date) FROM clean_ledger) - (90 * origin) * INTERVAL 1 DAY AS DATE) AS end_date,
           CAST((SELECT MAX(purchase_date) FROM clean_ledger) - (90 * origin + 90) * INTERVAL 1 DAY AS DATE) AS cutoff
    FROM origins
),
hist AS (
    SELECT c.origin, c.cutoff, l.customer_id, MAX(l.purchase_date) AS last_date, COUNT(*) AS frequency,
           CAST(SUM(l.price) AS DOUBLE) AS price_sum
    FROM cuts c JOIN clean_ledger l ON l.purchase_date <= c.cutoff
    GROUP BY c.origin, c.cutoff, l.customer_id
),
anchors AS (
    SELECT c.origin, MAX(l.purchase_date) AS anchor
    FROM cuts c JOIN clean_ledger l ON l.purchase_date <= c.cutoff
    GROUP BY c.origin
),
hold AS (
    SELECT c.origin, l.customer_id, CAST(SUM(l.price) AS DOUBLE) AS spend_total
    FROM cuts c JOIN clean_ledger l ON l.purchase_date > c.cutoff AND l.purchase_date <= c.end_date
    GROUP BY c.origin, l.customer_id
)
SELECT CAST(h.origin AS INTEGER) AS origin, h.cutoff AS cutoff_date, h.customer_id,
       CAST(date_diff('day', a.anchor, h.last_date) AS BIGINT) AS recency,
       h.frequency, h.price_sum, h.price_sum / h.frequency AS price_mean,
       COALESCE(o.spend_total, 0.0) AS spend_90_total,
       CAST(CASE WHEN o.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS spend_90_flag
FROM hist h
JOIN anchors a ON a.origin = h.origin
LEFT JOIN hold o ON o.origin = h.origin AND o.customer_id = h.customer_id
