-- Each current representative's training and missing courses.
-- uses: latest_people, fact_training
WITH totals AS (
    SELECT person_code, count(year) AS attendance_count, count(DISTINCT course_code) AS course_count,
        max(year) AS last_year
    FROM (SELECT DISTINCT person_code FROM latest_people WHERE source_table = 'sales_representative')
    LEFT JOIN fact_training ON sales_representative_code = person_code
    GROUP BY ALL
)
SELECT person_code AS sales_representative_code, attendance_count, course_count, last_year, (
    SELECT coalesce(string_agg(code, ',' ORDER BY code), '') FROM code_list
    WHERE source_table = 'course' AND NOT EXISTS (
        FROM fact_training AS t WHERE t.sales_representative_code = person_code AND course_code = code::VARCHAR
    )
) AS missing_courses
FROM totals
