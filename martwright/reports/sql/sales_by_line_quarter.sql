-- Sales per product line and quarter.
-- uses: priced_lines, named_products
SELECT product_line_en, order_year, quarter(order_date)::INT AS order_quarter, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(turnover), 0)::DECIMAL(25, 2) AS turnover, coalesce(sum(profit), 0)::DECIMAL(25, 2) AS profit
FROM priced_lines LEFT JOIN named_products USING (product_number)
GROUP BY ALL
