-- One row per staging row and foreign key whose value the parent lacks.
-- uses: database_rows, load_inventory_feed, load_forecast_feed, load_target_feed
WITH links (child_table, child_column, parent_table) AS (VALUES
    ('product_type', 'product_line_code', 'product_line'),
    ('sales_branch', 'country_code', 'country'),
    ('product', 'product_type_code', 'product_type'),
    ('retailer_site', 'country_code', 'country'),
    ('sales_staff', 'sales_branch_code', 'sales_branch'),
    ('order_header', 'retailer_site_code', 'retailer_site'),
    ('order_header', 'sales_staff_code', 'sales_staff'),
    ('order_header', 'sales_branch_code', 'sales_branch'),
    ('order_header', 'order_method_code', 'order_method'),
    ('order_details', 'order_number', 'order_header'),
    ('order_details', 'product_number', 'product'),
    ('returned_item', 'order_detail_code', 'order_details'),
    ('returned_item', 'return_reason_code', 'return_reason'),
    ('sales_representative', 'sales_office_code', 'sales_office'),
    ('sales_representative', 'manager_code', 'sales_representative'),
    ('satisfaction', 'sales_representative_code', 'sales_representative'),
    ('satisfaction', 'satisfaction_type_code', 'satisfaction_type'),
    ('training', 'sales_representative_code', 'sales_representative'),
    ('training', 'course_code', 'course'),
    ('crm_country', 'sales_territory_code', 'sales_territory'),
    ('sales_demographic', 'customer_codemr', 'customer_headquarters'),
    ('sales_demographic', 'age_group_code', 'age_group'),
    ('customer_contact', 'customer_site_code', 'customer_store'),
    ('customer_store', 'customer_code', 'customer'),
    ('customer_store', 'country_code', 'crm_country'),
    ('customer', 'customer_codemr', 'customer_headquarters'),
    ('customer', 'customer_type_code', 'customer_type'),
    ('customer_headquarters', 'country_code', 'crm_country'),
    ('customer_headquarters', 'segment_code', 'customer_segment'),
    ('inventory_levels', 'product_number', 'product'),
    ('product_forecast', 'product_number', 'product'),
    ('sales_target', 'sales_staff_code', 'sales_staff'),
    ('sales_target', 'product_number', 'product')
), children AS (
    SELECT row_number() OVER () AS row_id, * FROM (
        SELECT * EXCLUDE (key, bad_flag) FROM database_rows
        UNION ALL BY NAME SELECT 'inventory_levels' AS table_name, product_number FROM load_inventory_feed
        UNION ALL BY NAME SELECT 'product_forecast' AS table_name, product_number FROM load_forecast_feed
        UNION ALL BY NAME SELECT 'sales_target' AS table_name, product_number, sales_staff_code FROM load_target_feed
    )
), used AS (
    UNPIVOT children ON COLUMNS(* EXCLUDE (row_id, table_name)) INTO NAME column_name VALUE missing_key
)
SELECT child_table, child_column, parent_table, missing_key, row_id
FROM used
JOIN links ON table_name = child_table AND column_name = child_column
ANTI JOIN database_rows AS parent ON parent.table_name = parent_table AND parent.key[1] = missing_key
