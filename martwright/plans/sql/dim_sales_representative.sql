-- The employee versions, without their surrogate keys.
-- uses: readable_dates
WITH people AS (
    SELECT DISTINCT person.*, day AS hired FROM person LEFT JOIN readable_dates ON text = date_hired
), snapshots AS (
    SELECT person_code AS staff_code, extract_date, struct_pack(
        first_name := coalesce(r.first_name, s.first_name), last_name := coalesce(r.last_name, s.last_name),
        position_en := coalesce(r.position_en, s.position_en), work_phone := coalesce(r.work_phone, s.work_phone),
        extension := coalesce(r.extension, s.extension), fax := coalesce(r.fax, s.fax),
        email := coalesce(r.email, s.email), date_hired := coalesce(r.hired, s.hired),
        sales_office_code := r.premises_code::VARCHAR, manager_code := r.manager_code,
        pk_sales_office := r.premises_code::VARCHAR, pk_sales_branch := s.premises_code::VARCHAR,
        pk_sales_staff := s.person_code, pk_sales_representative := r.person_code
    ) AS state
    FROM (SELECT * FROM people WHERE source_table = 'sales_representative') AS r
    FULL JOIN (SELECT * FROM people WHERE source_table = 'sales_staff') AS s USING (person_code, extract_date)
), changes AS (
    SELECT *, if(row_number() OVER timeline = 1, DATE '1900-01-01', extract_date) AS valid_from
    FROM snapshots
    WINDOW timeline AS (PARTITION BY staff_code ORDER BY extract_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT staff_code, state.*, valid_from,
    lead(valid_from) OVER (PARTITION BY staff_code ORDER BY valid_from) AS valid_till
FROM changes
