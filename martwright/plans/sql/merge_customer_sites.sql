-- One current record per site, the store's values first.
-- uses: latest_premises
SELECT premises_code AS site_code, s.premises_code AS pk_customer_store, r.premises_code AS pk_retailer_site,
    coalesce(s.customer_code, r.customer_code) AS customer_code,
    coalesce(s.address1, r.address1) AS address1, coalesce(s.address2, r.address2) AS address2,
    coalesce(s.city, r.city) AS city, coalesce(s.region, r.region) AS region,
    coalesce(s.postal_zone, r.postal_zone) AS postal_zone, coalesce(s.country_code, r.country_code) AS country_code,
    coalesce(s.active_indicator, r.active_indicator) AS active_indicator
FROM (SELECT DISTINCT * FROM latest_premises WHERE source_table = 'customer_store') AS s
FULL JOIN (SELECT DISTINCT * FROM latest_premises WHERE source_table = 'retailer_site') AS r USING (premises_code)
