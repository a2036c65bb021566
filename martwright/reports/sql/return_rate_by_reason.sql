-- Returns per product line and reason, against the units that the line sold.
-- uses: priced_lines, named_products
WITH reasons AS (
    SELECT code AS return_reason_code, code_name FROM code_list WHERE source_table = 'return_reason'
), lines AS (
    SELECT *, coalesce(sum(quantity) OVER (PARTITION BY product_line_en), 0)::BIGINT AS units_sold
    FROM priced_lines LEFT JOIN named_products USING (product_number)
), totals AS (
    SELECT product_line_en, coalesce(reasons.return_reason_code, -1) AS return_reason_code, units_sold,
        count(*) AS return_count, coalesce(sum(return_quantity), 0)::BIGINT AS returned_units,
        coalesce(sum(return_quantity::DECIMAL(20, 0) * unit_sale_price), 0)::DECIMAL(25, 2) AS refunds
    FROM returned_item JOIN lines USING (order_detail_code) LEFT JOIN reasons USING (return_reason_code)
    GROUP BY 1, 2, 3
)
SELECT product_line_en, return_reason_code, code_name AS return_description_en, return_count, returned_units, refunds,
    units_sold, if(units_sold > 0, returned_units / units_sold, NULL) AS return_rate
FROM totals LEFT JOIN reasons USING (return_reason_code)
