-- How the values of each date column read.
-- uses: readable_dates, latest_people
WITH texts (table_name, column_name, text) AS (
    SELECT 'order_header', 'order_date', order_date FROM order_header
    UNION ALL SELECT 'returned_item', 'return_date', return_date FROM returned_item
    UNION ALL SELECT 'product', 'introduction_date', introduction_date FROM product
    UNION ALL SELECT source_table, 'date_hired', date_hired FROM latest_people
    WHERE source_table IN ('sales_staff', 'sales_representative')
)
SELECT table_name, column_name,
    coalesce(form, if(coalesce(trim(text, ' '), '') = '', 'missing', 'invalid')) AS date_form,
    count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM texts LEFT JOIN readable_dates USING (text)
GROUP BY ALL
