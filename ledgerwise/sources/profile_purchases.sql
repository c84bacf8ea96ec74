SELECT 'raw' AS stage, column_name, data_type, non_null, row_count
FROM (
    SELECT COUNT(*) AS row_count,
           COUNT(txn_id) AS c1, COUNT(customer_id) AS c2, COUNT(date_code) AS c3,
           COUNT(quantity) AS c4, COUNT(price) AS c5, COUNT(loaded_at) AS c6
    FROM purchases
) c,
LATERAL (VALUES ('txn_id', 'bigint', c1), ('customer_id', 'bigint', c2), ('date_code', 'int', c3),
                ('quantity', 'bigint', c4), ('price', 'decimal(18,2)', c5), ('loaded_at', 'timestamp', c6))
        AS v(column_name, data_type, non_null)
UNION ALL
SELECT 'clean' AS stage, column_name, data_type, non_null, row_count
FROM (
    SELECT COUNT(*) AS row_count,
           COUNT(txn_id) AS c1, COUNT(customer_id) AS c2, COUNT(purchase_date) AS c3,
           COUNT(quantity) AS c4, COUNT(price) AS c5, COUNT(loaded_at) AS c6
    FROM clean_ledger
) c,
LATERAL (VALUES ('txn_id', 'bigint', c1), ('customer_id', 'bigint', c2), ('purchase_date', 'date', c3),
                ('quantity', 'bigint', c4), ('price', 'decimal(18,2)', c5), ('loaded_at', 'timestamp', c6))
        AS v(column_name, data_type, non_null)
