SELECT line_id, file_name, line_no, line,
       TRY_CAST(f1 AS BIGINT) AS customer_id,
       CASE WHEN ok THEN CAST(try_strptime(f2, '%Y%m%d') AS DATE) END AS purchase_date,
       TRY_CAST(f3 AS BIGINT) AS quantity,
       TRY_CAST(f4 AS DECIMAL(18,2)) AS price
FROM (
    SELECT *,
           regexp_extract(line, '^[ \t\r\n]*([0-9]+)[ \t\r\n]+([0-9]{8})[ \t\r\n]+([0-9]+)[ \t\r\n]+([0-9]+(\.[0-9]{1,2})?)[ \t\r\n]*$', 1) AS f1,
           regexp_extract(line, '^[ \t\r\n]*([0-9]+)[ \t\r\n]+([0-9]{8})[ \t\r\n]+([0-9]+)[ \t\r\n]+([0-9]+(\.[0-9]{1,2})?)[ \t\r\n]*$', 2) AS f2,
           regexp_extract(line, '^[ \t\r\n]*([0-9]+)[ \t\r\n]+([0-9]{8})[ \t\r\n]+([0-9]+)[ \t\r\n]+([0-9]+(\.[0-9]{1,2})?)[ \t\r\n]*$', 3) AS f3,
           regexp_extract(line, '^[ \t\r\n]*([0-9]+)[ \t\r\n]+([0-9]{8})[ \t\r\n]+([0-9]+)[ \t\r\n]+([0-9]+(\.[0-9]{1,2})?)[ \t\r\n]*$', 4) AS f4,
           regexp_full_match(line, '[ \t\r\n]*([0-9]+)[ \t\r\n]+([0-9]{8})[ \t\r\n]+([0-9]+)[ \t\r\n]+([0-9]+(\.[0-9]{1,2})?)[ \t\r\n]*') AS ok
    FROM ledger_lines
) m
