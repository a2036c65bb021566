-- Per extract date and dated table: whether its system loaded, and what readers see afterwards.
-- uses: staging_tables
WITH extracted AS (
    SELECT extract_date, source_table AS table_name, premises_code AS code,
        source_table IN ('retailer_site', 'customer_store') AND coalesce(active_indicator NOT IN (0, 1), true) AS bad
    FROM premises
    UNION ALL SELECT extract_date, source_table, person_code, false FROM person
), grid AS (
    SELECT extract_date, unnest([
        'retailer_site', 'sales_branch', 'sales_staff', 'sales_office', 'sales_representative',
        'customer_store', 'customer_contact'
    ]) AS table_name
    FROM (SELECT DISTINCT extract_date FROM extracted)
), checked AS (
    SELECT extract_date, table_name, source_system, count(code) AS rows_read,
        count(DISTINCT code) < count(code) OR count(*) FILTER (bad) > 0 AS fails
    FROM grid JOIN staging_tables USING (table_name) LEFT JOIN extracted USING (extract_date, table_name)
    GROUP BY extract_date, table_name, source_system
), judged AS (
    SELECT * EXCLUDE (fails),
        if(bool_or(fails) OVER (PARTITION BY extract_date, source_system), 'failed', 'loaded') AS status
    FROM checked
)
SELECT *,
    max(extract_date) FILTER (status = 'loaded') OVER so_far AS visible_extract,
    coalesce(arg_max(rows_read, extract_date) FILTER (status = 'loaded') OVER so_far, 0) AS visible_rows
FROM judged
WINDOW so_far AS (PARTITION BY table_name ORDER BY extract_date)
