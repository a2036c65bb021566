-- Each headquarters' summed sales share per age band.
SELECT customer_codemr,
    sum(sales_percent) FILTER (lower_age = 0 AND upper_age = 20)::BIGINT AS age0_20,
    sum(sales_percent) FILTER (lower_age = 21 AND upper_age = 30)::BIGINT AS age21_30,
    sum(sales_percent) FILTER (lower_age = 31 AND upper_age = 40)::BIGINT AS age31_40,
    sum(sales_percent) FILTER (lower_age = 41 AND upper_age = 50)::BIGINT AS age41_50,
    sum(sales_percent) FILTER (lower_age = 51 AND upper_age = 60)::BIGINT AS age51_60,
    sum(sales_percent) FILTER (lower_age = 61 AND upper_age = 70)::BIGINT AS age61_70
FROM sales_demographic LEFT JOIN code_list ON source_table = 'age_group' AND code = age_group_code
WHERE customer_codemr IS NOT NULL
GROUP BY ALL
