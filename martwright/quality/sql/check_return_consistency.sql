-- Returns that contradict their order line.
-- uses: read_returns, priced_lines
WITH matched AS (
    SELECT r.*, l.order_detail_code IS NULL AS no_line, order_date, quantity,
        sum(return_quantity) OVER (PARTITION BY r.order_detail_code) AS returned
    FROM read_returns AS r LEFT JOIN priced_lines AS l USING (order_detail_code)
)
SELECT return_code, 'no_line' AS problem, order_detail_code FROM matched WHERE no_line
UNION ALL SELECT return_code, 'before_order', order_detail_code FROM matched WHERE return_date < order_date
UNION ALL SELECT return_code, 'over_returned', order_detail_code FROM matched WHERE returned > quantity
