-- Forecast and units sold per product and month.
-- uses: fact_product_forecast, priced_lines
WITH sold AS (
    SELECT product_number, order_year AS year, order_month AS month, sum(quantity) AS units
    FROM priced_lines SEMI JOIN product USING (product_number)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT product_number, year, month, expected_volume, coalesce(units, 0)::BIGINT AS units_sold,
    (units_sold - expected_volume)::DECIMAL(25, 2) AS difference,
    if(expected_volume > 0, abs(difference)::DOUBLE / expected_volume, NULL) AS relative_error
FROM fact_product_forecast FULL JOIN sold USING (product_number, year, month)
