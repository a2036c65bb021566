-- The returns with their date read.
-- uses: readable_dates
SELECT returned_item.* REPLACE (day AS return_date)
FROM returned_item LEFT JOIN readable_dates ON text = return_date
