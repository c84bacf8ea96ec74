WITH days AS (SELECT DISTINCT customer_id, purchase_date FROM clean_ledger),
gaps AS (
    SELECT customer_id, purchase_date,
           date_diff('day', lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date), purchase_date) AS gap
    FROM days
),
rhythm AS (
    SELECT customer_id, COUNT(*) AS purchase_days, MAX(purchase_date) AS last_date, CAST(median(gap) AS DOUBLE) AS median_gap
    FROM gaps GROUP BY customer_id
),
due AS (SELECT *, last_date + CAST(floor(median_gap + 0.5) AS INTEGER) AS due_date FROM rhythm)
SELECT customer_id, purchase_days, last_date, median_gap, due_date,
       CASE WHEN due_date IS NOT NULL
            THEN greatest(date_diff('day', due_date, (SELECT MAX(purchase_date) FROM clean_ledger)), 0) END AS overdue_days
FROM due
