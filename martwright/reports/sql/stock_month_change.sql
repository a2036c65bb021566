-- Each stock count beside that of the month before.
-- uses: fact_inventory_levels
SELECT now.product_number, now.inventory_year, now.inventory_month, now.inventory_count,
    earlier.inventory_count AS previous_count, now.inventory_count - previous_count AS stock_change,
    if(previous_count > 0, stock_change / previous_count, NULL) AS change_rate
FROM fact_inventory_levels AS now
LEFT JOIN fact_inventory_levels AS earlier ON earlier.product_number = now.product_number
    AND earlier.inventory_year * 12 + earlier.inventory_month + 1 = now.inventory_year * 12 + now.inventory_month
