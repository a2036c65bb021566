-- Each branch month beside the months up to it, in its own year and the one before.
-- uses: priced_lines
WITH monthly AS (
    SELECT sales_branch_code, order_year, order_month, coalesce(sum(turnover), 0) AS amount
    FROM priced_lines WHERE order_date IS NOT NULL AND sales_branch_code IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT m.* EXCLUDE (amount), o.amount, m.order_year - o.order_year AS back, o.order_month = m.order_month AS same
    FROM monthly AS m JOIN monthly AS o USING (sales_branch_code)
    WHERE o.order_month <= m.order_month
)
SELECT sales_branch_code, order_year, order_month,
    sum(if(back = 0 AND same, amount, 0))::DECIMAL(25, 2) AS turnover,
    sum(if(back = 0, amount, 0))::DECIMAL(25, 2) AS ytd_turnover,
    sum(if(back = 1 AND same, amount, 0))::DECIMAL(25, 2) AS prior_turnover,
    sum(if(back = 1, amount, 0))::DECIMAL(25, 2) AS prior_ytd_turnover,
    if(prior_ytd_turnover > 0, (ytd_turnover - prior_ytd_turnover)::DOUBLE / prior_ytd_turnover, NULL) AS ytd_growth
FROM compared
GROUP BY sales_branch_code, order_year, order_month
