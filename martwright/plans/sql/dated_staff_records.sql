-- The staff records of valid years and known employees, with the version valid on 1 January.
-- uses: dim_sales_representative
WITH records AS (
    SELECT *, make_date(record_year, 1, 1) AS first_day FROM staff_record WHERE record_year BETWEEN 1900 AND 2099
)
SELECT records.*, record_year::INT AS year, valid_from AS staff_from
FROM records ASOF JOIN dim_sales_representative ON staff_code = sales_representative_code AND first_day >= valid_from
