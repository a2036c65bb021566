-- The distinct attendances of listed courses, without surrogate keys.
-- uses: dated_staff_records
SELECT DISTINCT year, sales_representative_code, course_code::VARCHAR AS course_code, staff_from
FROM dated_staff_records
WHERE source_table = 'training' AND course_code IN (SELECT code FROM code_list WHERE source_table = 'course')
