-- Headquarters whose age shares do not total 100.
-- uses: pivot_age_bands
SELECT customer_codemr, coalesce(sum(share), 0)::BIGINT AS total_percent,
    coalesce(string_agg(band, ',' ORDER BY band) FILTER (share IS NULL), '') AS missing_bands
FROM pivot_age_bands
UNPIVOT INCLUDE NULLS (share FOR band IN (age0_20, age21_30, age31_40, age41_50, age51_60, age61_70))
GROUP BY ALL HAVING total_percent <> 100
