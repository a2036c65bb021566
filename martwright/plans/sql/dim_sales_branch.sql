-- The branch versions, without their surrogate keys.
-- uses: countries
WITH snapshots AS (
    SELECT premises_code AS branch_code, extract_date, struct_pack(
        address1 := coalesce(o.address1, b.address1), address2 := coalesce(o.address2, b.address2),
        city := coalesce(o.city, b.city), region := coalesce(o.region, b.region),
        postal_zone := coalesce(o.postal_zone, b.postal_zone),
        g.territory_name_en, g.flag_image, g.currency_name, g.language, g.country,
        pk_sales_branch := b.premises_code::VARCHAR, pk_sales_office := o.premises_code::VARCHAR
    ) AS state
    FROM (SELECT DISTINCT * FROM premises WHERE source_table = 'sales_office') AS o
    FULL JOIN (SELECT DISTINCT * FROM premises WHERE source_table = 'sales_branch') AS b
        USING (premises_code, extract_date)
    LEFT JOIN countries AS g ON g.country_code = coalesce(o.country_code, b.country_code)
), changes AS (
    SELECT *, if(row_number() OVER timeline = 1, DATE '1900-01-01', extract_date) AS valid_from
    FROM snapshots
    WINDOW timeline AS (PARTITION BY branch_code ORDER BY extract_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT branch_code, state.*, valid_from,
    lead(valid_from) OVER (PARTITION BY branch_code ORDER BY valid_from) AS valid_till
FROM changes
