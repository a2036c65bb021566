-- Each retailer's turnover and refunds.
-- uses: priced_lines
WITH owners AS (
    SELECT premises_code AS retailer_site_code, last(customer_code ORDER BY extract_date) AS customer_code
    FROM premises WHERE source_table = 'retailer_site' GROUP BY ALL
), refunded AS (
    SELECT order_detail_code, count(*) AS returns, sum(return_quantity::DECIMAL(20, 0) * unit_sale_price) AS refund
    FROM returned_item JOIN priced_lines USING (order_detail_code) GROUP BY ALL
), totals AS (
    SELECT customer_code, company_name, count(*) AS line_count, count(returns) AS returned_lines,
        coalesce(sum(turnover), 0)::DECIMAL(25, 2) AS turnover, coalesce(sum(refund), 0)::DECIMAL(25, 2) AS refunds
    FROM priced_lines
    LEFT JOIN refunded USING (order_detail_code)
    LEFT JOIN owners USING (retailer_site_code)
    LEFT JOIN customer_company USING (customer_code)
    GROUP BY ALL
)
SELECT *, (turnover - refunds)::DECIMAL(25, 2) AS net_turnover FROM totals
