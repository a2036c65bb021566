-- The columns of the three feeds; key_place orders those that form the key.
SELECT * FROM (VALUES
    ('inventory_levels', 'inventory_year', true, 1),
    ('inventory_levels', 'inventory_month', true, 2),
    ('inventory_levels', 'product_number', true, 3),
    ('inventory_levels', 'inventory_count', true, NULL),
    ('product_forecast', 'product_number', true, 1),
    ('product_forecast', 'year', true, 2),
    ('product_forecast', 'month', true, 3),
    ('product_forecast', 'expected_volume', true, NULL),
    ('sales_target', 'sales_staff_code', true, 1),
    ('sales_target', 'sales_year', true, 2),
    ('sales_target', 'sales_period', true, 3),
    ('sales_target', 'retailer_name', false, NULL),
    ('sales_target', 'product_number', true, 4),
    ('sales_target', 'sales_target', true, NULL),
    ('sales_target', 'retailer_code', true, 5)
) AS t (source_table, column_name, is_number, key_place)
