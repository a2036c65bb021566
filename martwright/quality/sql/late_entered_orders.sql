-- The orders dated over 30 days before the median date of the 21 orders around them.
-- uses: read_orders
WITH entered AS (
    SELECT *,
        quantile_disc(order_date, 0.5) OVER (ORDER BY order_number ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
            AS estimated_entry_date
    FROM read_orders WHERE order_date IS NOT NULL
)
SELECT order_number, order_date, estimated_entry_date, (estimated_entry_date - order_date)::INT AS days_late,
    sales_staff_code, sales_branch_code
FROM entered WHERE days_late > 30
