-- Sales by a site's country then and now.
-- uses: priced_lines
WITH sightings AS (
    SELECT DISTINCT premises_code, extract_date, country_code FROM premises WHERE source_table = 'retailer_site'
), sites AS (
    SELECT premises_code AS retailer_site_code, min(extract_date) AS first_extract,
        last(country_code ORDER BY extract_date) AS is_country_code
    FROM sightings GROUP BY ALL
)
SELECT order_year, country_code AS was_country_code, is_country_code, count(*) AS line_count,
    count(DISTINCT retailer_site_code) AS site_count, coalesce(sum(turnover), 0)::DECIMAL(25, 2) AS turnover
FROM priced_lines JOIN sites USING (retailer_site_code)
ASOF JOIN sightings ON premises_code = retailer_site_code AND greatest(order_date, first_extract) >= extract_date
WHERE order_date IS NOT NULL
GROUP BY ALL
