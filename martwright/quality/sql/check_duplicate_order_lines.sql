-- Groups of order lines that are equal but for their code.
-- uses: priced_lines
WITH groups AS (
    SELECT * EXCLUDE (order_detail_code), min(order_detail_code) AS first_code, count(*) AS line_count
    FROM order_details WHERE order_number IS NOT NULL
    GROUP BY ALL HAVING line_count > 1
)
SELECT first_code, groups.order_number, groups.product_number, line_count,
    coalesce(turnover * (line_count - 1)::DECIMAL(20, 0), 0)::DECIMAL(25, 2) AS excess_turnover
FROM groups JOIN priced_lines ON order_detail_code = first_code
