SELECT line_id, file_name, line_no, customer_id, purchase_date, quantity, price
FROM parsed_lines
WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
