-- Multi-column keys that hold a null or come more than once.
-- uses: database_rows, well_formed_lines
WITH keys AS (
    SELECT table_name, key FROM database_rows WHERE table_name IN ('training', 'satisfaction')
    UNION ALL SELECT source_table, key FROM well_formed_lines
)
SELECT table_name, array_to_string([coalesce(code::VARCHAR, '') FOR code IN key], '|') AS key_text,
    if(list_count(key) < len(key), 'null_in_key', 'repeated') AS finding, count(*) AS row_count
FROM keys
GROUP BY ALL HAVING finding = 'null_in_key' OR row_count > 1
