-- Current texts beyond their limit, and prices that are no money.
-- uses: latest_premises, latest_people
WITH texts (table_name, row_key, cell) AS (
    SELECT 'product', product_number, unnest([
        ('product_name', 100, product_name), ('product_image', 50, product_image),
        ('language', 50, language), ('description', 500, description)
    ]) FROM product
    UNION ALL SELECT 'customer_company', customer_code, ('company_name', 100, company_name) FROM customer_company
    UNION ALL SELECT 'order_header', order_number, ('retailer_name', 100, retailer_name) FROM order_header
    UNION ALL SELECT source_table, premises_code, unnest([
        ('address1', 100, address1), ('address2', 100, address2), ('city', 50, city), ('region', 50, region),
        ('postal_zone', 20, postal_zone)
    ]) FROM latest_premises WHERE source_table IN ('retailer_site', 'customer_store', 'sales_branch', 'sales_office')
    UNION ALL SELECT source_table, person_code, unnest([
        ('first_name', 50, first_name), ('last_name', 50, last_name), ('email', 100, email)
    ]) FROM latest_people WHERE source_table IN ('sales_staff', 'sales_representative')
    UNION ALL SELECT source_table, person_code, unnest([('email', 100, email), ('gender', 15, gender)])
    FROM latest_people WHERE source_table = 'customer_contact'
)
SELECT DISTINCT table_name, row_key, cell[1] AS column_name, cell[2] AS allowed, length(cell[3])::INT AS actual
FROM texts WHERE actual > allowed
UNION ALL
SELECT 'order_details', order_detail_code, name, NULL, NULL
FROM order_details UNPIVOT (price FOR name IN (unit_cost, unit_price, unit_sale_price))
WHERE TRY_CAST(price::VARCHAR AS DECIMAL(15, 2)) IS NULL
