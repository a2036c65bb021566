-- The loaded forecasts of listed products and valid months.
-- uses: load_forecast_feed
SELECT product_number, year::INT AS year, month::INT AS month,
    TRY_CAST(expected_volume AS DECIMAL(15, 2)) AS expected_volume
FROM load_forecast_feed SEMI JOIN product USING (product_number)
WHERE year BETWEEN 1900 AND 2099 AND month BETWEEN 1 AND 12
