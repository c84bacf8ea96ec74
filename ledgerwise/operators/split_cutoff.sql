SELECT MAX(purchase_date) AS last_date, CAST(MAX(purchase_date) - INTERVAL 90 DAY AS DATE) AS cutoff_date
FROM clean_ledger
