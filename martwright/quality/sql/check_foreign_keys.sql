-- The values that each foreign key's parent lacks.
-- uses: orphaned_values
SELECT child_table, child_column, parent_table, missing_key, count(*) AS row_count FROM orphaned_values GROUP BY ALL
