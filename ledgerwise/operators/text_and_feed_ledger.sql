SELECT 'feed' AS source, txn_id AS record_id, customer_id, purchase_date, quantity, price FROM clean_ledger
UNION ALL
SELECT 'text' AS source, line_id AS record_id, customer_id, purchase_date, quantity, price
FROM parsed_lines
WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
