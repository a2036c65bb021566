-- Closing and average stock per product line and quarter.
-- uses: fact_inventory_levels, named_products
WITH per_product AS (
    SELECT product_number, inventory_year, (inventory_month + 2) // 3 AS inventory_quarter,
        arg_max(inventory_count, inventory_month) AS closing, avg(inventory_count) AS mean
    FROM fact_inventory_levels GROUP BY ALL
)
SELECT product_line_en, inventory_year, inventory_quarter, count(*) AS product_count,
    sum(closing)::BIGINT AS closing_units,
    TRY_CAST(
        coalesce(sum(closing::DECIMAL(20, 0) * TRY_CAST(production_cost::VARCHAR AS DECIMAL(15, 2))), 0)
        AS DECIMAL(25, 2)
    ) AS closing_value,
    sum(mean) AS average_units
FROM per_product JOIN named_products USING (product_number)
GROUP BY ALL
