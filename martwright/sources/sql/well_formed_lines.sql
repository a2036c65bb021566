-- The well-formed data lines: their key, their one other number, and any retailer name.
-- uses: feed_fields
SELECT source_table, file_name, line_no,
    list(number ORDER BY key_place) FILTER (key_place IS NOT NULL) AS key,
    max(number) FILTER (is_number AND key_place IS NULL) AS amount,
    max(nullif(raw_value, '')) FILTER (NOT is_number) AS retailer_name
FROM feed_fields
GROUP BY ALL
HAVING bool_and(number IS NOT NULL OR NOT is_number)
