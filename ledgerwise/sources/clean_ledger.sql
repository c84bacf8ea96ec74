SELECT txn_id, customer_id, purchase_date, quantity, price, loaded_at
FROM (
    SELECT txn_id, customer_id, quantity, price, loaded_at,
           CASE WHEN regexp_full_match(CAST(date_code AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d') AS DATE) END AS purchase_date,
           row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) AS delivery
    FROM purchases
) d
WHERE delivery = 1 AND purchase_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
