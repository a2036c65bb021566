-- The 31 staging tables, with their system and its place in the load order.
SELECT 'sales' AS source_system, 1 AS place, unnest([
    'order_method', 'return_reason', 'product_line', 'country', 'product_type', 'sales_branch', 'product',
    'retailer_site', 'sales_staff', 'order_header', 'order_details', 'returned_item'
]) AS table_name
UNION ALL
SELECT 'staff', 2, unnest([
    'course', 'sales_office', 'sales_representative', 'satisfaction', 'satisfaction_type', 'training'
])
UNION ALL
SELECT 'crm', 3, unnest([
    'sales_territory', 'age_group', 'crm_country', 'sales_demographic', 'customer_segment', 'customer_type',
    'customer_contact', 'customer_store', 'customer', 'customer_headquarters'
])
UNION ALL
SELECT 'feed', 4, unnest(['inventory_levels', 'product_forecast', 'sales_target'])
