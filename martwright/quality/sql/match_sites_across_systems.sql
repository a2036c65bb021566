-- Each sales site's nearest CRM store, found by comparing it with every store of its city.
-- DuckDB measures edits in bytes, so each pair is first respelled with one byte per character.
-- uses: latest_premises
WITH places AS (
    SELECT DISTINCT source_table, premises_code AS code, country_code, lower(trim(city, ' ')) AS town,
        lower(trim(address1, ' ')) AS street
    FROM latest_premises
), sites AS (
    SELECT * FROM places WHERE source_table = 'retailer_site'
), candidates AS (
    SELECT sites.code, store.code AS store_code,
        array_to_string(list_distinct(regexp_extract_all(sites.street || store.street, '(?s).')), '') AS letters,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes,
        levenshtein(translate(sites.street, letters, bytes), translate(store.street, letters, bytes)) AS edits
    FROM sites JOIN places AS store USING (country_code, town)
    WHERE store.source_table = 'customer_store'
)
SELECT code AS retailer_site_code,
    first(store_code ORDER BY edits, store_code <> code, store_code) AS customer_site_code,
    min(edits)::INT AS edit_distance, count(store_code) AS candidate_count
FROM sites LEFT JOIN (SELECT * FROM candidates WHERE edits <= 2) USING (code)
GROUP BY code
