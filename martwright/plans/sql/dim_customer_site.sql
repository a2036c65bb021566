-- The site versions, without their surrogate keys.
-- uses: countries, pivot_age_bands
WITH snapshots AS (
    SELECT premises_code AS site_code, extract_date, struct_pack(
        address1 := coalesce(s.address1, r.address1), address2 := coalesce(s.address2, r.address2),
        city := coalesce(s.city, r.city), region := coalesce(s.region, r.region),
        postal_zone := coalesce(s.postal_zone, r.postal_zone),
        g.territory_name_en, g.flag_image, g.currency_name, g.language, g.country,
        c.company_name, customer_type_en := t.code_name,
        segment_description := seg.description, segment_name := seg.code_name,
        hq_address1 := h.address1, hq_address2 := h.address2, hq_city := h.city, hq_region := h.region,
        hq_postal_zone := h.postal_zone, hq_phone := h.phone, hq_fax := h.fax,
        hq_language := hg.language, hq_currency_name := hg.currency_name, hq_flag_image := hg.flag_image,
        hq_territory_name_en := hg.territory_name_en, hq_country := hg.country,
        a.age61_70, a.age51_60, a.age41_50, a.age31_40, a.age21_30, a.age0_20,
        active_indicator := coalesce(s.active_indicator, r.active_indicator)::VARCHAR,
        pk_customer_store := s.premises_code, pk_retailer_site := r.premises_code
    ) AS state
    FROM (SELECT DISTINCT * FROM premises WHERE source_table = 'customer_store') AS s
    FULL JOIN (SELECT DISTINCT * FROM premises WHERE source_table = 'retailer_site') AS r
        USING (premises_code, extract_date)
    LEFT JOIN countries AS g ON g.country_code = coalesce(s.country_code, r.country_code)
    LEFT JOIN customer_company AS c ON c.customer_code = coalesce(s.customer_code, r.customer_code)
    LEFT JOIN code_list AS t ON t.source_table = 'customer_type' AND t.code = c.customer_type_code
    LEFT JOIN customer_headquarters AS h ON h.customer_codemr = c.customer_codemr
    LEFT JOIN countries AS hg ON hg.country_code = h.country_code
    LEFT JOIN code_list AS seg ON seg.source_table = 'customer_segment' AND seg.code = h.segment_code
    LEFT JOIN pivot_age_bands AS a ON a.customer_codemr = h.customer_codemr
), changes AS (
    SELECT *, if(row_number() OVER timeline = 1, DATE '1900-01-01', extract_date) AS valid_from
    FROM snapshots
    WINDOW timeline AS (PARTITION BY site_code ORDER BY extract_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT site_code, state.*, valid_from, lead(valid_from) OVER (PARTITION BY site_code ORDER BY valid_from) AS valid_till
FROM changes
