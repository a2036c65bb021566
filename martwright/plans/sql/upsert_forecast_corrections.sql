-- Each forecast key's last and first well-formed line.
-- uses: well_formed_lines
SELECT key[1] AS product_number, key[2] AS year, key[3] AS month,
    last(amount ORDER BY file_name, line_no) AS expected_volume,
    first(amount ORDER BY file_name, line_no) AS first_volume,
    max(file_name) AS file_name
FROM well_formed_lines
WHERE source_table = 'product_forecast'
GROUP BY key
