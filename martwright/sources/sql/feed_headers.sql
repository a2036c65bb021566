-- The column names of each file whose header is usable.
-- uses: feed_records, feed_columns
WITH expected AS (
    SELECT source_table, list(column_name) AS allowed, list(column_name) FILTER (is_number) AS needed
    FROM feed_columns GROUP BY ALL
)
SELECT source_table, file_name, [lower(trim(field, ' ')) FOR field IN fields] AS header
FROM feed_records JOIN expected USING (source_table)
WHERE line_no = 1
    AND list_has_all(header, needed) AND list_has_all(allowed, header) AND list_unique(header) = len(header)
