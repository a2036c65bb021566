-- The audit counts and verdict of every database table.
-- uses: staging_tables, database_rows, orphaned_values
WITH keys AS (
    SELECT table_name, key, list_count(key) < len(key) AS has_null, count(*) AS n, count(*) FILTER (bad_flag) AS flagged
    FROM database_rows GROUP BY table_name, key
), counts AS (
    SELECT source_system, place, table_name,
        coalesce(sum(n), 0)::BIGINT AS rows_read,
        coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
        count(*) FILTER (n > 1 AND NOT has_null) AS repeated_keys,
        coalesce(sum(flagged), 0)::BIGINT AS bad_flags
    FROM staging_tables LEFT JOIN keys USING (table_name)
    WHERE source_system <> 'feed'
    GROUP BY ALL
), verdicts AS (
    SELECT source_system, if(sum(repeated_keys + bad_flags) > 0, 'failed', 'loaded') AS status FROM counts GROUP BY ALL
)
SELECT *, if(status = 'loaded', rows_read, 0) AS rows_loaded,
    (SELECT count(DISTINCT row_id) FROM orphaned_values WHERE child_table = table_name) AS orphan_rows
FROM counts JOIN verdicts USING (source_system)
