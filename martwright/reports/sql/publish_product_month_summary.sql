-- Sales, returns, targets, forecast and stock per product and month, with the receipts that they imply.
-- uses: dim_product, fact_order_details, fact_returned_item, fact_sales_target
-- uses: fact_product_forecast, fact_inventory_levels
WITH entries AS (
    SELECT product_number, order_year AS year, order_month AS month, quantity, turnover, profit FROM fact_order_details
    UNION ALL BY NAME
    SELECT product_number, return_year AS year, return_month AS month, return_quantity FROM fact_returned_item
    UNION ALL BY NAME
    SELECT product_number, sales_year AS year, sales_period AS month, sales_target FROM fact_sales_target
    UNION ALL BY NAME
    SELECT product_number, year, month FROM fact_product_forecast
    UNION ALL BY NAME
    SELECT product_number, inventory_year AS year, inventory_month AS month FROM fact_inventory_levels
), months AS (
    SELECT product_number, year, month, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(turnover), 0)::DECIMAL(25, 2) AS turnover, coalesce(sum(profit), 0)::DECIMAL(25, 2) AS profit,
        coalesce(sum(return_quantity), 0)::BIGINT AS units_returned,
        coalesce(sum(sales_target), 0)::DECIMAL(25, 2) AS target_total
    FROM entries GROUP BY ALL
), stock AS (
    SELECT product_number AS counted, inventory_year * 12 + inventory_month AS period, inventory_count
    FROM fact_inventory_levels
)
SELECT product_number, year, month, product_line_en, units_sold, turnover, profit, units_returned, target_total,
    expected_volume, closing.inventory_count,
    closing.inventory_count - opening.inventory_count + units_sold - units_returned AS implied_receipts
FROM months
LEFT JOIN dim_product USING (product_number)
LEFT JOIN fact_product_forecast USING (product_number, year, month)
LEFT JOIN stock AS closing ON closing.counted = product_number AND closing.period = year * 12 + month
LEFT JOIN stock AS opening ON opening.counted = product_number AND opening.period = year * 12 + month - 1
