-- Members that orders named before their first extract.
-- uses: read_orders
WITH arrivals AS (
    SELECT
        CASE WHEN source_table IN ('customer_store', 'retailer_site') THEN 'site'
            WHEN source_table IN ('sales_office', 'sales_branch') THEN 'branch'
            WHEN source_table IN ('sales_representative', 'sales_staff') THEN 'employee'
            WHEN source_table = 'customer_contact' THEN 'contact'
        END AS entity,
        code, min(extract_date) AS first_extract
    FROM (
        SELECT source_table, premises_code AS code, extract_date FROM premises
        UNION ALL SELECT source_table, person_code, extract_date FROM person
    )
    GROUP BY ALL
), named AS (
    UNPIVOT read_orders
    ON retailer_site_code AS site, retailer_contact_code AS contact, sales_staff_code AS employee,
        sales_branch_code AS branch
    INTO NAME entity VALUE code
)
SELECT entity, code, first_extract, count(*) AS early_orders, min(order_date) AS first_order_date
FROM named LEFT JOIN arrivals USING (entity, code)
WHERE first_extract IS NULL OR order_date < first_extract
GROUP BY ALL
