-- The audit of the CRM system's load.
-- uses: database_loads
SELECT table_name, rows_read, null_key_rows, repeated_keys, bad_flags, orphan_rows, status, rows_loaded
FROM database_loads WHERE source_system = 'crm'
