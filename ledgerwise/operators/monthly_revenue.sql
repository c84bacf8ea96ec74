SELECT m.month_start, COALESCE(CAST(r.revenue AS DOUBLE), 0.0) AS revenue
FROM (
    SELECT CAST(unnest(generate_series(
               CAST(date_trunc('month', MIN(purchase_date)) AS TIMESTAMP),
               CAST(date_trunc('month', MAX(purchase_date)) AS TIMESTAMP),
               INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM clean_ledger
) m
LEFT JOIN (
    SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, SUM(price) AS revenue
    FROM clean_ledger GROUP BY 1
) r ON r.month_start = m.month_start
