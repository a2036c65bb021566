-- Nulls in the order and return columns that the warehouse requires.
WITH cells (table_name, row_key, column_name, code) AS (
    SELECT 'order_header', order_number, name, code FROM order_header UNPIVOT INCLUDE NULLS (code FOR name IN (
        retailer_site_code, retailer_contact_code, sales_staff_code, sales_branch_code, order_method_code
    ))
    UNION ALL
    SELECT 'order_details', order_detail_code, name, code
    FROM order_details UNPIVOT INCLUDE NULLS (code FOR name IN (order_number, product_number))
    UNION ALL
    SELECT 'returned_item', return_code, name, code
    FROM returned_item UNPIVOT INCLUDE NULLS (code FOR name IN (order_detail_code, return_reason_code))
)
SELECT table_name, row_key, column_name FROM cells WHERE code IS NULL
