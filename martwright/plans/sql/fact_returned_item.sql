-- The returns fact, without surrogate keys.
-- uses: read_returns, fact_order_details
SELECT return_code, order_detail_code AS order_code, return_date,
    day(return_date)::INT AS return_day, month(return_date)::INT AS return_month, year(return_date)::INT AS return_year,
    coalesce(reason.code, -1) AS return_reason_code, return_quantity,
    coalesce(f.product_number, -1) AS product_number, product_image,
    coalesce(order_method_code, -1) AS order_method_code,
    site_from, contact_from, staff_from, branch_from,
    f.quantity, f.unit_cost, f.unit_price, f.unit_sale_price, f.margin, discount, turnover, profit
FROM read_returns
LEFT JOIN order_details AS line USING (order_detail_code)
LEFT JOIN product ON product.product_number = line.product_number
LEFT JOIN fact_order_details AS f ON f.order_code = order_detail_code
LEFT JOIN code_list AS reason ON reason.source_table = 'return_reason' AND reason.code = return_reason_code
