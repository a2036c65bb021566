-- Each stock count against the units sold in its month and the two before.
-- uses: fact_inventory_levels, priced_lines
WITH paced AS (
    SELECT stock.product_number, inventory_year, inventory_month, inventory_count,
        coalesce(sum(quantity), 0)::BIGINT AS recent_units
    FROM fact_inventory_levels AS stock
    LEFT JOIN priced_lines AS line ON line.product_number = stock.product_number
        AND (inventory_year - order_year) * 12 + inventory_month - order_month BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT *, if(recent_units > 0, 3 * inventory_count / recent_units, NULL) AS months_of_cover,
    CASE WHEN inventory_count <= 0 THEN 'empty' WHEN recent_units <= 0 THEN 'idle' ELSE 'moving' END AS stock_state
FROM paced
