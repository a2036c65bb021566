-- Each source's rows per valid month.
-- uses: used_periods
SELECT year::INT AS year, month::INT AS month,
    count(*) FILTER (table_name = 'order_header') AS order_count,
    count(*) FILTER (table_name = 'returned_item') AS return_count,
    count(*) FILTER (table_name = 'inventory_levels') AS inventory_rows,
    count(*) FILTER (table_name = 'product_forecast') AS forecast_rows,
    count(*) FILTER (table_name = 'sales_target') AS target_rows
FROM used_periods
WHERE year BETWEEN 1900 AND 2099 AND month BETWEEN 1 AND 12
GROUP BY ALL
