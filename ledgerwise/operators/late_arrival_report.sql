SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE date_diff('day', purchase_date, CAST(timezone('UTC', loaded_at) AS DATE)) > 2) AS late_records,
       CAST(MAX(date_diff('day', purchase_date, CAST(timezone('UTC', loaded_at) AS DATE))) AS BIGINT) AS max_delay_days
FROM clean_ledger
GROUP BY 1
