-- The keys that the periodic facts refuse on the first extract of people, and why they still do on all extracts.
-- uses: load_inventory_feed, load_forecast_feed, load_target_feed
WITH employees AS (
    SELECT person_code, min(extract_date) = (SELECT min(extract_date) FROM person) AS is_early
    FROM person WHERE source_table IN ('sales_staff', 'sales_representative') GROUP BY person_code
), inputs AS (
    SELECT 'fact_product_forecast' AS table_name, [product_number, year, month] AS key, product_number, year, month
    FROM load_forecast_feed
    UNION ALL BY NAME
    SELECT 'fact_inventory_levels' AS table_name, [inventory_year, inventory_month, product_number] AS key,
        product_number, inventory_year AS year, inventory_month AS month
    FROM load_inventory_feed
    UNION ALL BY NAME
    SELECT 'fact_sales_target' AS table_name,
        [sales_staff_code, sales_year, sales_period, product_number, retailer_code] AS key,
        product_number, sales_year AS year, sales_period AS month, sales_staff_code AS staff_code
    FROM load_target_feed
    UNION ALL BY NAME
    SELECT 'fact_' || source_table AS table_name,
        [record_year, sales_representative_code, if(source_table = 'training', course_code, satisfaction_type_code)]
            AS key,
        record_year AS year, sales_representative_code AS staff_code,
        if(source_table = 'training', 'course', 'satisfaction_type') AS labels
    FROM staff_record WHERE source_table IN ('training', 'satisfaction')
), judged AS (
    SELECT table_name, array_to_string([coalesce(part::VARCHAR, '') FOR part IN key], '|') AS key_text,
        CASE WHEN list_count(key) < len(key) THEN 'null_key'
            WHEN year NOT BETWEEN 1900 AND 2099 THEN 'invalid_year'
            WHEN month NOT BETWEEN 1 AND 12 THEN 'invalid_month'
            WHEN labels IS NULL AND product.product_number IS NULL THEN 'unknown_product'
            WHEN labels IS NOT NULL AND code IS NULL THEN 'unknown_code'
        END AS lasting,
        coalesce(lasting, if(staff_code IS NOT NULL AND is_early IS NOT true, 'unknown_employee', NULL))
            AS first_reason,
        coalesce(lasting, if(staff_code IS NOT NULL AND is_early IS NULL, 'unknown_employee', NULL)) AS final_reason
    FROM inputs
    LEFT JOIN product ON product.product_number = inputs.product_number
    LEFT JOIN code_list ON source_table = labels AND code = key[3]
    LEFT JOIN employees ON person_code = staff_code
)
SELECT table_name, key_text, count(*) AS row_count, first_reason, final_reason
FROM judged WHERE first_reason IS NOT NULL GROUP BY ALL
