-- Each employee version, cut on every day on which a version of its office starts or ends.
-- uses: dim_sales_representative, dim_sales_branch
WITH office_days AS (
    SELECT pk_sales_office AS sales_office_code, unnest([valid_from, valid_till]) AS day FROM dim_sales_branch
), starts AS (
    SELECT staff_code, valid_from, valid_from AS period_from FROM dim_sales_representative
    UNION
    SELECT staff_code, valid_from, day FROM dim_sales_representative JOIN office_days USING (sales_office_code)
    WHERE day > valid_from AND (valid_till IS NULL OR day < valid_till)
)
SELECT e.staff_code, period_from,
    lead(period_from) OVER (PARTITION BY e.staff_code ORDER BY period_from) AS period_till,
    e.valid_from AS staff_from, e.sales_office_code, e.position_en,
    b.valid_from AS branch_from, b.city, b.country, b.territory_name_en,
    CASE WHEN e.sales_office_code IS NULL THEN 'no_code' WHEN b.valid_from IS NULL THEN 'unknown_office' ELSE 'linked'
    END AS link_state
FROM starts JOIN dim_sales_representative AS e USING (staff_code, valid_from)
LEFT JOIN dim_sales_branch AS b ON b.pk_sales_office = e.sales_office_code
    AND period_from >= b.valid_from AND period_from < coalesce(b.valid_till, 'infinity'::DATE)
