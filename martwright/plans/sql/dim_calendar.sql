-- Every day of the years from the first to the last in use.
-- uses: used_periods
WITH days AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY)) AS moment
    FROM used_periods WHERE year BETWEEN 1900 AND 2099
)
SELECT moment::DATE AS full_date, day(moment)::INT AS day, month(moment)::INT AS month,
    quarter(moment)::INT AS quarter, year(moment)::INT AS year
FROM days
