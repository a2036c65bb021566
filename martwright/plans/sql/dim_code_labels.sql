-- The four code-and-label dimensions, two of them with an unknown member.
SELECT 'dim_' || source_table AS table_name, code::VARCHAR AS code, code_name
FROM code_list
FULL JOIN (VALUES ('order_method', -1), ('return_reason', -1)) AS added (source_table, code) USING (source_table, code)
WHERE source_table IN ('order_method', 'return_reason', 'satisfaction_type', 'course')
