-- Five facts, each summed per employee and year, then joined.
-- uses: priced_lines, read_returns, fact_sales_target, fact_training, fact_satisfaction
WITH sold (staff_code, year, n_orders, amount, gain) AS (
    SELECT sales_staff_code, order_year, count(DISTINCT order_number), sum(turnover), sum(profit)
    FROM priced_lines GROUP BY ALL
), returned (staff_code, year, units) AS (
    SELECT sales_staff_code, year(return_date)::INT, sum(return_quantity)
    FROM read_returns JOIN priced_lines USING (order_detail_code) GROUP BY ALL
), targets (staff_code, year, target) AS (
    SELECT sales_staff_code, sales_year, sum(sales_target) FROM fact_sales_target GROUP BY ALL
), trained (staff_code, year, courses) AS (
    SELECT sales_representative_code, year, count(*) FROM fact_training GROUP BY ALL
), rated (staff_code, year, ratings) AS (
    SELECT sales_representative_code, year, count(*) FROM fact_satisfaction GROUP BY ALL
)
SELECT staff_code, year, coalesce(n_orders, 0) AS order_count,
    coalesce(amount, 0)::DECIMAL(25, 2) AS turnover, coalesce(gain, 0)::DECIMAL(25, 2) AS profit,
    coalesce(units, 0)::BIGINT AS returned_units, coalesce(target, 0)::DECIMAL(25, 2) AS target_total,
    coalesce(courses, 0) AS course_count, coalesce(ratings, 0) AS rating_count
FROM sold
FULL JOIN returned USING (staff_code, year)
FULL JOIN targets USING (staff_code, year)
FULL JOIN trained USING (staff_code, year)
FULL JOIN rated USING (staff_code, year)
WHERE staff_code IS NOT NULL AND year IS NOT NULL
