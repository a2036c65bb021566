-- Sales per year and place of the selling branch, with subtotals.
-- uses: priced_lines, dim_sales_branch
SELECT (4 - bit_count(grouping(order_year, territory_name_en, country, city)))::INT AS depth,
    order_year, territory_name_en, country, city,
    count(DISTINCT order_number) AS order_count, count(DISTINCT retailer_site_code) AS site_count,
    coalesce(sum(turnover), 0)::DECIMAL(25, 2) AS turnover, coalesce(sum(profit), 0)::DECIMAL(25, 2) AS profit
FROM priced_lines ASOF LEFT JOIN dim_sales_branch ON branch_code = sales_branch_code AND order_date >= valid_from
WHERE order_date IS NOT NULL
GROUP BY ROLLUP (order_year, territory_name_en, country, city)
HAVING count(*) > 0
