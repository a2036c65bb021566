-- The order headers with their date read.
-- uses: readable_dates
SELECT order_header.* REPLACE (day AS order_date), year(day)::INT AS order_year, month(day)::INT AS order_month
FROM order_header LEFT JOIN readable_dates ON text = order_date
