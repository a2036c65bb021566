-- The sales demographics, with the next free codes given to the rows without one.
SELECT *, false AS was_filled FROM sales_demographic WHERE demographic_code IS NOT NULL
UNION ALL
SELECT
    (SELECT coalesce(max(demographic_code), 0) FROM sales_demographic) + row_number() OVER (
        ORDER BY customer_codemr NULLS FIRST, age_group_code NULLS FIRST, sales_percent NULLS FIRST
    ),
    customer_codemr, age_group_code, sales_percent, true
FROM sales_demographic WHERE demographic_code IS NULL
