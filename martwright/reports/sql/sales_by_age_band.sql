-- Yearly turnover times each age share, and the rest.
-- uses: priced_lines, dim_customer_site
WITH lines AS (
    SELECT order_year, turnover,
        [coalesce(share, 0) FOR share IN [age0_20, age21_30, age31_40, age41_50, age51_60, age61_70]] AS shares
    FROM priced_lines ASOF LEFT JOIN dim_customer_site ON site_code = retailer_site_code AND order_date >= valid_from
    WHERE order_date IS NOT NULL AND turnover IS NOT NULL
), spread AS (
    SELECT order_year, turnover, unnest(list_append(shares, 100 - list_sum(shares)))::DECIMAL(20, 0) AS share,
        unnest(['age0_20', 'age21_30', 'age31_40', 'age41_50', 'age51_60', 'age61_70', 'unallocated']) AS age_band
    FROM lines
)
SELECT order_year, age_band, (sum(turnover * share) * 0.01)::DECIMAL(29, 4) AS allocated_turnover
FROM spread GROUP BY ALL
