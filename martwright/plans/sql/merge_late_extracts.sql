-- The versions of the four histories, which do not depend on when their extracts were delivered.
-- uses: dim_customer_site, dim_customer_contact, dim_sales_branch, dim_sales_representative
SELECT 'dim_customer_site' AS table_name, site_code AS member_code, valid_from, valid_till, city AS detail
FROM dim_customer_site
UNION ALL
SELECT 'dim_customer_contact', customer_contact_code, valid_from, valid_till, job_position_en FROM dim_customer_contact
UNION ALL
SELECT 'dim_sales_branch', branch_code, valid_from, valid_till, city FROM dim_sales_branch
UNION ALL
SELECT 'dim_sales_representative', staff_code, valid_from, valid_till, position_en FROM dim_sales_representative
