WITH firsts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(purchase_date)) AS DATE) AS cohort_month
    FROM clean_ledger GROUP BY customer_id
),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month),
last_month AS (SELECT CAST(date_trunc('month', MAX(purchase_date)) AS DATE) AS m FROM clean_ledger),
grid AS (
    SELECT s.cohort_month, s.cohort_size,
           CAST(unnest(generate_series(CAST(s.cohort_month AS TIMESTAMP), CAST(l.m AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes s CROSS JOIN last_month l
),
activity AS (
    SELECT f.cohort_month, CAST(date_trunc('month', c.purchase_date) AS DATE) AS month,
           COUNT(DISTINCT c.customer_id) AS active_customers, SUM(c.price) AS revenue
    FROM clean_ledger c JOIN firsts f ON f.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT g.cohort_month,
       CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS month_offset,
       CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.active_customers, 0) AS BIGINT) AS active_customers,
       COALESCE(CAST(a.revenue AS DOUBLE), 0.0) AS revenue
FROM grid g
LEFT JOIN activity a ON a.cohort_month = g.cohort_month AND a.month = g.month
