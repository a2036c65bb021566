-- Each site's group, found by following shared addresses to everything that it reaches.
WITH RECURSIVE residents AS (
    SELECT DISTINCT premises_code AS code, country_code, nullif(replace(lower(address1), ' ', ''), '') AS street,
        nullif(replace(lower(postal_zone), ' ', ''), '') AS postcode
    FROM premises WHERE source_table IN ('retailer_site', 'customer_store')
), reach (site_code, code) AS (
    SELECT code, code FROM residents
    UNION
    SELECT site_code, b.code
    FROM reach JOIN residents AS a USING (code) JOIN residents AS b USING (country_code, street, postcode)
)
SELECT site_code, min(code) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
