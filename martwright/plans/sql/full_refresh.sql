-- The size of every staging table after a refresh, which ends at the first failed database.
-- uses: staging_tables, database_loads, feed_load_audit
WITH loadable AS (
    SELECT table_name, rows_loaded FROM database_loads
    UNION ALL SELECT source_table, rows_loaded FROM feed_load_audit
), reached AS (
    SELECT *, place < coalesce((SELECT min(place) FROM database_loads WHERE status = 'failed'), 5) AS is_reached
    FROM staging_tables
)
SELECT table_name, source_system,
    coalesce(sum(rows_loaded) FILTER (is_reached), 0)::BIGINT AS rows_first_run, rows_first_run AS rows_second_run
FROM reached LEFT JOIN loadable USING (table_name)
GROUP BY table_name, source_system
