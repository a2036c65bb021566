-- The verdict on each feed file, and the size of its table afterwards.
-- uses: feed_records, feed_headers, well_formed_lines
WITH files AS (
    SELECT source_table, file_name,
        count(*) FILTER (is_data) AS data_lines,
        data_lines - count(key) AS bad_lines,
        CASE WHEN count(header) = 0 THEN 'bad_header'
            WHEN bad_lines > 0 THEN 'bad_line'
            WHEN count(DISTINCT key) < count(key) THEN 'repeated_key'
        END AS flaw
    FROM feed_records
    LEFT JOIN feed_headers USING (source_table, file_name)
    LEFT JOIN well_formed_lines USING (source_table, file_name, line_no)
    GROUP BY source_table, file_name
), clashing AS (
    SELECT DISTINCT source_table, file_name, 'key_exists' AS clash
    FROM well_formed_lines JOIN files USING (source_table, file_name)
    WHERE flaw IS NULL
    QUALIFY file_name > min(file_name) OVER (PARTITION BY source_table, key)
)
SELECT source_table, file_name, data_lines, bad_lines,
    coalesce(flaw, clash, 'loaded') AS status,
    if(status = 'loaded', data_lines, 0) AS rows_loaded,
    (sum(rows_loaded) OVER (PARTITION BY source_table ORDER BY file_name))::BIGINT AS rows_total
FROM files LEFT JOIN clashing USING (source_table, file_name)
