-- Discounts and losses per year and order method.
-- uses: priced_lines
WITH methods AS (
    SELECT code AS order_method_code, code_name FROM code_list WHERE source_table = 'order_method'
), totals AS (
    SELECT order_year, coalesce(methods.order_method_code, -1) AS order_method_code, count(*) AS line_count,
        count(*) FILTER (unit_sale_price < unit_price) AS discounted_lines,
        count(*) FILTER (unit_sale_price < unit_cost) AS loss_lines,
        sum(quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(25, 2) AS list_value,
        sum(turnover)::DECIMAL(25, 2) AS turnover
    FROM priced_lines LEFT JOIN methods USING (order_method_code)
    WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price > 0 AND turnover IS NOT NULL
    GROUP BY 1, 2
)
SELECT order_year, order_method_code, code_name AS order_method_en, line_count, discounted_lines, loss_lines,
    list_value, turnover, (list_value - turnover)::DOUBLE / list_value AS discount_rate
FROM totals LEFT JOIN methods USING (order_method_code)
