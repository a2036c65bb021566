-- One row per field of the data lines that are as wide as their usable header.
-- uses: feed_records, feed_headers, feed_columns
WITH named AS (
    SELECT source_table, file_name, line_no, unnest(header) AS column_name, unnest(fields) AS raw_value
    FROM feed_records JOIN feed_headers USING (source_table, file_name)
    WHERE is_data AND len(fields) = len(header)
)
SELECT *, TRY_CAST(regexp_extract(raw_value, '^ *([+-]?[0-9]{1,18})(\.0+)? *$', 1) AS BIGINT) AS number
FROM named JOIN feed_columns USING (source_table, column_name)
