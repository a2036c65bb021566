-- Dense keys for all employees and contacts, in order of first appearance.
SELECT source_table, person_code, min(extract_date) AS first_seen,
    row_number() OVER (ORDER BY first_seen, source_table, person_code) AS surrogate_key
FROM person
WHERE source_table IN ('sales_staff', 'sales_representative', 'customer_contact')
GROUP BY source_table, person_code
