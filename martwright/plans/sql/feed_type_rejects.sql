-- Every unusable header, line of the wrong width and field that is no whole number.
-- uses: feed_records, feed_headers, feed_fields
SELECT DISTINCT source_table, file_name, 1::BIGINT AS line_no, '*' AS column_name, 'bad_header' AS reason,
    NULL::VARCHAR AS raw_value
FROM feed_records ANTI JOIN feed_headers USING (source_table, file_name)
UNION ALL
SELECT source_table, file_name, line_no, '*', 'field_count', NULL
FROM feed_records JOIN feed_headers USING (source_table, file_name)
WHERE is_data AND len(fields) <> len(header)
UNION ALL
SELECT source_table, file_name, line_no, column_name, if(trim(raw_value, ' ') = '', 'blank', 'not_whole'), raw_value
FROM feed_fields
WHERE is_number AND number IS NULL
