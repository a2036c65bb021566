-- Table sizes after a refresh that stopped before publishing CRM, and after its restart.
-- uses: full_refresh
SELECT table_name, if(source_system IN ('sales', 'staff'), rows_first_run, 0) AS rows_after_stop,
    rows_first_run AS rows_after_restart
FROM full_refresh
