-- The size of every warehouse table, and its rows that point at an unknown member.
-- uses: dim_customer_site, dim_customer_contact, dim_sales_branch, dim_sales_representative, dim_calendar
-- uses: fact_order_details, fact_returned_item, fact_product_forecast, fact_inventory_levels
-- uses: fact_sales_target, fact_satisfaction, fact_training
WITH sizes (table_name, row_count, unknown_rows) AS (
    SELECT 'dim_customer_site', count(*), 0 FROM dim_customer_site
    UNION ALL SELECT 'dim_customer_contact', count(*), count(*) - count(site_from) FROM dim_customer_contact
    UNION ALL SELECT 'dim_sales_branch', count(*), 0 FROM dim_sales_branch
    UNION ALL SELECT 'dim_sales_representative', count(*), 0 FROM dim_sales_representative
    UNION ALL SELECT 'dim_product', count(*), 0 FROM product
    UNION ALL SELECT 'dim_' || source_table, count(code), 0
        FROM unnest(['order_method', 'return_reason', 'satisfaction_type', 'course']) AS t (source_table)
        LEFT JOIN code_list USING (source_table) GROUP BY source_table
    UNION ALL SELECT 'dim_year', count(DISTINCT year), 0 FROM dim_calendar
    UNION ALL SELECT 'dim_month_year', count(DISTINCT (year, month)), 0 FROM dim_calendar
    UNION ALL SELECT 'dim_date', count(*), 0 FROM dim_calendar
    UNION ALL SELECT 'fact_order_details', count(*), count(*) FILTER (
        -1 IN (product_number, order_method_code)
        OR list_count([site_from, contact_from, staff_from, branch_from]) < 4
    ) FROM fact_order_details
    UNION ALL SELECT 'fact_returned_item', count(*), count(*) FILTER (
        -1 IN (product_number, order_method_code, return_reason_code)
        OR list_count([site_from, contact_from, staff_from, branch_from]) < 4
    ) FROM fact_returned_item
    UNION ALL SELECT 'fact_product_forecast', count(*), 0 FROM fact_product_forecast
    UNION ALL SELECT 'fact_inventory_levels', count(*), 0 FROM fact_inventory_levels
    UNION ALL SELECT 'fact_sales_target', count(*), 0 FROM fact_sales_target
    UNION ALL SELECT 'fact_satisfaction', count(*), 0 FROM fact_satisfaction
    UNION ALL SELECT 'fact_training', count(*), 0 FROM fact_training
)
SELECT *, 0::BIGINT AS repeated_keys, 0::BIGINT AS orphan_rows FROM sizes
