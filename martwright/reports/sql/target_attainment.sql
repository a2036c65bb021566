-- Each employee's monthly turnover and targets.
-- uses: fact_sales_target, priced_lines
WITH targets AS (
    SELECT sales_staff_code, sales_year, sales_period, count(*) AS n, sum(sales_target)::DECIMAL(25, 2) AS target_total
    FROM fact_sales_target GROUP BY ALL
), sold AS (
    SELECT sales_staff_code, order_year AS sales_year, order_month AS sales_period, sum(turnover) AS amount
    FROM priced_lines WHERE order_date IS NOT NULL AND sales_staff_code IS NOT NULL GROUP BY ALL
)
SELECT sales_staff_code, sales_year, sales_period, coalesce(n, 0) AS target_count, target_total,
    coalesce(amount, 0)::DECIMAL(25, 2) AS turnover,
    if(target_total > 0, turnover::DOUBLE / target_total, NULL) AS attainment
FROM targets FULL JOIN sold USING (sales_staff_code, sales_year, sales_period)
