-- Each extract of people compared with the previous extract of its source table.
WITH people AS (
    SELECT DISTINCT * FROM person WHERE source_table IN ('sales_staff', 'sales_representative', 'customer_contact')
), steps AS (
    SELECT source_table, lag(extract_date) OVER (PARTITION BY source_table ORDER BY extract_date) AS earlier,
        extract_date AS later
    FROM people GROUP BY source_table, extract_date
    QUALIFY earlier IS NOT NULL
)
SELECT source_table, later AS extract_date, person_code,
    CASE WHEN a.person_code IS NULL THEN 'inserted' WHEN b.person_code IS NULL THEN 'deleted' ELSE 'updated'
    END AS change_type,
    CASE WHEN change_type = 'updated' THEN concat_ws(',',
        if(a.first_name IS DISTINCT FROM b.first_name, 'first_name', NULL),
        if(a.last_name IS DISTINCT FROM b.last_name, 'last_name', NULL),
        if(a.position_en IS DISTINCT FROM b.position_en, 'position_en', NULL),
        if(a.work_phone IS DISTINCT FROM b.work_phone, 'work_phone', NULL),
        if(a.extension IS DISTINCT FROM b.extension, 'extension', NULL),
        if(a.fax IS DISTINCT FROM b.fax, 'fax', NULL),
        if(a.email IS DISTINCT FROM b.email, 'email', NULL),
        if(a.date_hired IS DISTINCT FROM b.date_hired, 'date_hired', NULL),
        if(a.premises_code IS DISTINCT FROM b.premises_code, 'premises_code', NULL),
        if(a.manager_code IS DISTINCT FROM b.manager_code, 'manager_code', NULL),
        if(a.gender IS DISTINCT FROM b.gender, 'gender', NULL)
    ) END AS changed_columns
FROM (SELECT * FROM people JOIN steps USING (source_table) WHERE extract_date = earlier) AS a
FULL JOIN (SELECT * FROM people JOIN steps USING (source_table) WHERE extract_date = later) AS b
    USING (source_table, later, person_code)
WHERE changed_columns IS DISTINCT FROM ''
