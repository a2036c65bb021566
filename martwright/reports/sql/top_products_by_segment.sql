-- The ten best products per segment and year.
-- uses: priced_lines, dim_customer_site
WITH totals AS (
    SELECT segment_name, order_year, product_number, product_name, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(turnover), 0)::DECIMAL(25, 2) AS turnover
    FROM priced_lines JOIN product USING (product_number)
    ASOF LEFT JOIN dim_customer_site ON site_code = retailer_site_code AND order_date >= valid_from
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT segment_name, order_year,
    (row_number() OVER (PARTITION BY segment_name, order_year ORDER BY turnover DESC, product_number))::INT
        AS sales_rank,
    product_number, product_name, units, turnover
FROM totals
QUALIFY sales_rank <= 10
