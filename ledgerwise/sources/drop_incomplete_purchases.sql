SELECT * FROM (
    SELECT txn_id, customer_id,
           CASE WHEN regexp_full_match(CAST(date_code AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d') AS DATE) END AS purchase_date,
           quantity, price, loaded_at
    FROM purchases
) p
WHERE purchase_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
