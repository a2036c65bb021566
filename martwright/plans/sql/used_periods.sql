-- The year and month, valid or not, of every row that the facts are made from.
-- uses: read_orders, read_returns, load_inventory_feed, load_forecast_feed, load_target_feed
SELECT 'order_header' AS table_name, year(order_date) AS year, month(order_date) AS month FROM read_orders
UNION ALL SELECT 'returned_item', year(return_date), month(return_date) FROM read_returns
UNION ALL SELECT 'inventory_levels', inventory_year, inventory_month FROM load_inventory_feed
UNION ALL SELECT 'product_forecast', year, month FROM load_forecast_feed
UNION ALL SELECT 'sales_target', sales_year, sales_period FROM load_target_feed
UNION ALL SELECT source_table, record_year, NULL FROM staff_record WHERE source_table IN ('training', 'satisfaction')
