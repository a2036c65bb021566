-- One-sided members and differing attributes in the latest extracts of the overlapping tables.
-- uses: latest_premises, latest_people
WITH sides (source_table, entity, is_sales) AS (VALUES
    ('retailer_site', 'site', true), ('customer_store', 'site', false),
    ('sales_branch', 'branch', true), ('sales_office', 'branch', false),
    ('sales_staff', 'employee', true), ('sales_representative', 'employee', false)
), members AS (
    SELECT premises_code AS member, premises_code::VARCHAR AS code,
        COLUMNS(* EXCLUDE (premises_code, extract_date))::VARCHAR
    FROM latest_premises
    UNION BY NAME
    SELECT person_code AS member, person_code::VARCHAR AS code, COLUMNS(* EXCLUDE (person_code, extract_date))::VARCHAR
    FROM latest_people
), cells AS (
    UNPIVOT members ON COLUMNS(* EXCLUDE (member, source_table)) INTO NAME attribute VALUE cell
), compared AS (
    SELECT entity, member AS code, attribute,
        max(cell) FILTER (is_sales) AS sales_value, max(cell) FILTER (NOT is_sales) AS other_value
    FROM cells JOIN sides USING (source_table)
    GROUP BY ALL
)
SELECT *, coalesce(lower(trim(sales_value, ' ')) = lower(trim(other_value, ' ')), false) AS cosmetic
FROM compared
WHERE if(attribute = 'code', sales_value IS DISTINCT FROM other_value, sales_value <> other_value)
