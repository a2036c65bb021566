-- One row per current row of the 28 database tables, with its key and the codes that it refers to.
-- uses: latest_premises, latest_people
SELECT source_table AS table_name, [code] AS key, parent_code AS product_line_code, parent_code AS sales_territory_code
FROM code_list
UNION ALL BY NAME
SELECT source_table AS table_name, [premises_code] AS key, customer_code, country_code,
    source_table IN ('retailer_site', 'customer_store') AND coalesce(active_indicator NOT IN (0, 1), true) AS bad_flag
FROM latest_premises
UNION ALL BY NAME
SELECT source_table AS table_name, [person_code] AS key, manager_code,
    premises_code AS sales_branch_code, premises_code AS sales_office_code, premises_code AS customer_site_code
FROM latest_people
UNION ALL BY NAME
SELECT source_table AS table_name, sales_representative_code, course_code, satisfaction_type_code,
    [record_year, sales_representative_code, if(source_table = 'training', course_code, satisfaction_type_code)] AS key
FROM staff_record
UNION ALL BY NAME
SELECT 'order_header' AS table_name, [order_number] AS key,
    retailer_site_code, sales_staff_code, sales_branch_code, order_method_code
FROM order_header
UNION ALL BY NAME
SELECT 'order_details' AS table_name, [order_detail_code] AS key, order_number, product_number FROM order_details
UNION ALL BY NAME
SELECT 'returned_item' AS table_name, [return_code] AS key, order_detail_code, return_reason_code FROM returned_item
UNION ALL BY NAME
SELECT 'product' AS table_name, [product_number] AS key, product_type_code FROM product
UNION ALL BY NAME
SELECT 'customer' AS table_name, [customer_code] AS key, customer_codemr, customer_type_code FROM customer_company
UNION ALL BY NAME
SELECT 'customer_headquarters' AS table_name, [customer_codemr] AS key, country_code, segment_code
FROM customer_headquarters
UNION ALL BY NAME
SELECT 'sales_demographic' AS table_name, [demographic_code] AS key, customer_codemr, age_group_code
FROM sales_demographic
