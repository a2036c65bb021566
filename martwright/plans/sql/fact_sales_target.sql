-- The loaded targets of known employees, listed products and valid months, without surrogate keys.
-- uses: load_target_feed, dim_sales_representative
WITH targets AS (
    SELECT *, make_date(sales_year, sales_period, 1) AS first_day
    FROM load_target_feed SEMI JOIN product USING (product_number)
    WHERE sales_year BETWEEN 1900 AND 2099 AND sales_period BETWEEN 1 AND 12
)
SELECT sales_staff_code, sales_year::INT AS sales_year, sales_period::INT AS sales_period, product_number,
    retailer_code::VARCHAR AS retailer_code, retailer_name, TRY_CAST(sales_target AS DECIMAL(15, 2)) AS sales_target,
    valid_from AS staff_from
FROM targets ASOF JOIN dim_sales_representative ON staff_code = sales_staff_code AND first_day >= valid_from
