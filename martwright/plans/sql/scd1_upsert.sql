-- Every contact's newest values, and what the latest extract did to them.
WITH snapshots AS (
    SELECT DISTINCT person_code, extract_date,
        struct_pack(premises_code, first_name, last_name, position_en, extension, fax, email, gender) AS state
    FROM person WHERE source_table = 'customer_contact'
)
SELECT person_code AS customer_contact_code, state.*, extract_date AS last_seen,
    CASE WHEN extract_date < max(extract_date) OVER () THEN 'retained'
        WHEN lag(extract_date) OVER timeline IS NULL THEN 'inserted'
        WHEN state IS DISTINCT FROM lag(state) OVER timeline THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM snapshots
WINDOW timeline AS (PARTITION BY person_code ORDER BY extract_date)
QUALIFY lead(extract_date) OVER timeline IS NULL
