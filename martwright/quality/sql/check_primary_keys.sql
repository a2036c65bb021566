-- Single-column keys that several rows of one table and extract hold.
-- uses: staging_tables
WITH keys (table_name, extract_date, key_value) AS (
    SELECT source_table, extract_date, premises_code FROM premises
    UNION ALL SELECT source_table, extract_date, person_code FROM person
    UNION ALL SELECT source_table, NULL, code FROM code_list
    UNION ALL SELECT 'order_header', NULL, order_number FROM order_header
    UNION ALL SELECT 'order_details', NULL, order_detail_code FROM order_details
    UNION ALL SELECT 'returned_item', NULL, return_code FROM returned_item
    UNION ALL SELECT 'product', NULL, product_number FROM product
    UNION ALL SELECT 'customer', NULL, customer_code FROM customer_company
    UNION ALL SELECT 'customer_headquarters', NULL, customer_codemr FROM customer_headquarters
    UNION ALL SELECT 'sales_demographic', NULL, demographic_code FROM sales_demographic
)
SELECT table_name, extract_date, key_value, count(*) AS row_count
FROM keys SEMI JOIN staging_tables USING (table_name)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING row_count > 1
