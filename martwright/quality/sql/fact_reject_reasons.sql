-- The input rows that each periodic fact sets aside, by reason.
-- uses: load_inventory_feed, load_forecast_feed, load_target_feed
WITH employees AS (
    SELECT DISTINCT person_code FROM person WHERE source_table IN ('sales_staff', 'sales_representative')
), monthly (table_name, product_number, year, month, staff_code) AS (
    SELECT 'fact_product_forecast', product_number, year, month, NULL FROM load_forecast_feed
    UNION ALL
    SELECT 'fact_inventory_levels', product_number, inventory_year, inventory_month, NULL FROM load_inventory_feed
    UNION ALL
    SELECT 'fact_sales_target', product_number, sales_year, sales_period, sales_staff_code FROM load_target_feed
), judged (table_name, reason) AS (
    SELECT table_name,
        CASE WHEN year NOT BETWEEN 1900 AND 2099 THEN 'invalid_year'
            WHEN month NOT BETWEEN 1 AND 12 THEN 'invalid_month'
            WHEN product_number NOT IN (SELECT product_number FROM product) THEN 'unknown_product'
            WHEN staff_code IS NOT NULL AND person_code IS NULL THEN 'unknown_employee'
        END
    FROM monthly LEFT JOIN employees ON person_code = staff_code
    UNION ALL
    SELECT 'fact_' || r.source_table,
        CASE WHEN record_year IS NULL OR sales_representative_code IS NULL
                OR if(labels = 'course', course_code, satisfaction_type_code) IS NULL THEN 'null_key'
            WHEN record_year NOT BETWEEN 1900 AND 2099 THEN 'invalid_year'
            WHEN code IS NULL THEN 'unknown_code'
            WHEN person_code IS NULL THEN 'unknown_employee'
            WHEN row_number() OVER (PARTITION BY labels, record_year, person_code, code) > 1 THEN 'repeated'
        END
    FROM staff_record AS r
    JOIN (VALUES ('training', 'course'), ('satisfaction', 'satisfaction_type')) AS t (records, labels)
        ON records = r.source_table
    LEFT JOIN code_list AS c
        ON c.source_table = labels AND code = if(labels = 'course', course_code, satisfaction_type_code)
    LEFT JOIN employees ON person_code = sales_representative_code
)
SELECT table_name, reason, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
