WITH snapshots AS (
    SELECT CAST(s AS DATE) AS snapshot_date
    FROM (SELECT unnest(generate_series(
              date_trunc('month', MIN(purchase_date)) + INTERVAL 1 MONTH, MAX(purchase_date)::TIMESTAMP, INTERVAL 1 MONTH)) AS s
          FROM clean_ledger)
    WHERE CAST(s AS DATE) + 89 <= (SELECT MAX(purchase_date) FROM clean_ledger)
),
known AS (
    SELECT s.snapshot_date, l.customer_id, MAX(l.purchase_date) AS last_date, COUNT(*) AS frequency,
           CAST(SUM(l.price) AS DOUBLE) AS price_sum
    FROM snapshots s
    JOIN clean_ledger l ON l.purchase_date < s.snapshot_date AND l.loaded_at < s.snapshot_date
    GROUP BY ALL
),
followed AS (
    SELECT s.snapshot_date, l.customer_id, CAST(SUM(l.price) AS DOUBLE) AS total
    FROM snapshots s JOIN clean_ledger l ON l.purchase_date BETWEEN s.snapshot_date AND s.snapshot_date + 89
    GROUP BY ALL
)
SELECT k.snapshot_date, k.customer_id,
       date_diff('day', MAX(k.last_date) OVER (PARTITION BY k.snapshot_date), k.last_date) AS recency,
       k.frequency, k.price_sum, k.price_sum / k.frequency AS price_mean,
       COALESCE(f.total, 0.0) AS spend_90_total,
       CAST(f.total IS NOT NULL AS INTEGER) AS spend_90_flag
FROM known k LEFT JOIN followed f USING (snapshot_date, customer_id)
