-- Representatives whose manager is missing from their extract.
WITH roster AS (SELECT DISTINCT * FROM person WHERE source_table = 'sales_representative')
SELECT r.extract_date, r.person_code AS sales_representative_code, r.manager_code,
    (SELECT max(extract_date) FROM roster WHERE person_code = r.manager_code AND extract_date < r.extract_date)
        AS manager_last_seen
FROM roster AS r ANTI JOIN roster AS m ON m.person_code = r.manager_code AND m.extract_date = r.extract_date
WHERE r.manager_code IS NOT NULL
