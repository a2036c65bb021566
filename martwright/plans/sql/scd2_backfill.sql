-- The versions of every site and branch, per source table.
WITH snapshots AS (
    SELECT DISTINCT source_table, premises_code, extract_date, struct_pack(
        customer_code, address1, address2, city, region, postal_zone, country_code, active_indicator
    ) AS state
    FROM premises
    WHERE source_table IN ('retailer_site', 'customer_store', 'sales_branch', 'sales_office')
), changes AS (
    SELECT * FROM snapshots
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY source_table, premises_code ORDER BY extract_date)
)
SELECT source_table, premises_code, (row_number() OVER timeline)::INT AS version_no, state.*,
    if(version_no = 1, DATE '1900-01-01', extract_date) AS valid_from, lead(extract_date) OVER timeline AS valid_till
FROM changes
WINDOW timeline AS (PARTITION BY source_table, premises_code ORDER BY extract_date)
