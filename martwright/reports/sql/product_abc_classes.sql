-- Products by cumulative share of turnover.
-- uses: priced_lines
WITH totals AS (
    SELECT product_number, sum(turnover)::DECIMAL(25, 2) AS turnover
    FROM priced_lines SEMI JOIN product USING (product_number)
    GROUP BY ALL HAVING sum(turnover) > 0
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(turnover) OVER best AS so_far, sum(turnover) OVER () AS whole
    FROM totals
    WINDOW best AS (ORDER BY turnover DESC, product_number)
)
SELECT product_number, turnover, sales_rank, so_far::DOUBLE / whole AS cumulative_share,
    CASE WHEN so_far - turnover < whole * 0.80 THEN 'A' WHEN so_far - turnover < whole * 0.95 THEN 'B' ELSE 'C'
    END AS abc_class
FROM ranked
