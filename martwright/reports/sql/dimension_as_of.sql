-- The employee versions valid on two days, and the current ones.
-- uses: dim_sales_representative
SELECT as_of, staff_code, last_name, position_en, sales_office_code, manager_code, valid_from, valid_till
FROM (SELECT *, unnest(['2023-05-14', '2023-05-15', 'current']) AS as_of FROM dim_sales_representative)
WHERE if(
    as_of = 'current',
    valid_till IS NULL,
    valid_from <= TRY_CAST(as_of AS DATE) AND TRY_CAST(as_of AS DATE) < coalesce(valid_till, 'infinity')
)
