SELECT txn_id, loaded_at, date_code,
       CASE WHEN regexp_full_match(CAST(date_code AS VARCHAR), '[0-9]{8}')
            THEN CAST(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d') AS DATE) END AS purchase_date
FROM purchases
