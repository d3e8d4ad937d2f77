-- The fields of every well-formed data line of the three deliveries, with null for an empty field.
WITH lines AS (
    SELECT 'usage' AS delivery, * FROM usage_csv_lines
    UNION ALL SELECT 'sales', * FROM sales_csv_lines
    UNION ALL SELECT 'gdp', * FROM gdp_csv_lines
)
SELECT delivery, line_id, file_name,
       [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
FROM lines
WHERE line_no <> 1 AND line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
