SELECT line_id, file_name, line_no, line
FROM parsed_lines
WHERE customer_id IS NULL OR purchase_date IS NULL OR quantity IS NULL OR price IS NULL
