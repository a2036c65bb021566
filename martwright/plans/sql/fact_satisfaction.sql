-- The distinct ratings of listed types, without surrogate keys.
-- uses: dated_staff_records
SELECT DISTINCT year, sales_representative_code, satisfaction_type_code, staff_from
FROM dated_staff_records
WHERE source_table = 'satisfaction'
    AND satisfaction_type_code IN (SELECT code FROM code_list WHERE source_table = 'satisfaction_type')
