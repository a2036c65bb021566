-- Every order line with its prices in cents, its turnover and profit, and its header's columns.
-- uses: read_orders
WITH rounded AS (
    SELECT * REPLACE (
        TRY_CAST(unit_cost::VARCHAR AS DECIMAL(15, 2)) AS unit_cost,
        TRY_CAST(unit_price::VARCHAR AS DECIMAL(15, 2)) AS unit_price,
        TRY_CAST(unit_sale_price::VARCHAR AS DECIMAL(15, 2)) AS unit_sale_price
    )
    FROM order_details
)
SELECT *,
    TRY_CAST(quantity::DECIMAL(20, 0) * unit_sale_price AS DECIMAL(15, 2)) AS turnover,
    TRY_CAST(quantity::DECIMAL(20, 0) * (unit_sale_price - unit_cost) AS DECIMAL(15, 2)) AS profit
FROM rounded LEFT JOIN read_orders USING (order_number)
