-- Months and products that have several targets.
-- uses: load_target_feed
SELECT sales_year, sales_period, product_number, count(*) AS row_count,
    count(DISTINCT sales_staff_code) AS staff_count, count(DISTINCT retailer_code) AS retailer_count,
    sum(sales_target)::DECIMAL(38, 0) AS total_target
FROM load_target_feed
GROUP BY ALL HAVING row_count > 1
