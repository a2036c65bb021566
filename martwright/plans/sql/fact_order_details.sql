-- The order fact; each version shows by its first day rather than its surrogate key.
-- uses: priced_lines, dim_customer_site, dim_customer_contact, dim_sales_representative, dim_sales_branch
WITH lines AS (
    SELECT *, ((unit_price - unit_sale_price) * 100::HUGEINT)::HUGEINT AS off,
        (unit_price * 100::HUGEINT)::HUGEINT AS list
    FROM priced_lines
)
SELECT order_detail_code AS order_code, order_number, coalesce(p.product_number, -1) AS product_number, retailer_name,
    s.valid_from AS site_from, c.valid_from AS contact_from, e.valid_from AS staff_from, b.valid_from AS branch_from,
    order_date, day(order_date)::INT AS order_day, order_month, order_year, coalesce(m.code, -1) AS order_method_code,
    quantity, unit_cost, unit_price, unit_sale_price, TRY_CAST(p.margin::VARCHAR AS DECIMAL(15, 2)) AS margin,
    TRY_CAST(
        (sign(off * list) * ((abs(off) * 20000 + abs(list)) // nullif(2 * abs(list), 0)))::DECIMAL(30, 0) * 0.0001
        AS DECIMAL(10, 4)
    ) AS discount,
    turnover, profit
FROM lines
LEFT JOIN product AS p ON p.product_number = lines.product_number
LEFT JOIN code_list AS m ON m.source_table = 'order_method' AND m.code = lines.order_method_code
ASOF LEFT JOIN dim_customer_site AS s ON s.site_code = retailer_site_code AND order_date >= s.valid_from
ASOF LEFT JOIN dim_customer_contact AS c
    ON c.customer_contact_code = retailer_contact_code AND order_date >= c.valid_from
ASOF LEFT JOIN dim_sales_representative AS e ON e.staff_code = sales_staff_code AND order_date >= e.valid_from
ASOF LEFT JOIN dim_sales_branch AS b ON b.branch_code = sales_branch_code AND order_date >= b.valid_from
