-- Site rows whose active flag is neither 0 nor 1.
SELECT source_table, extract_date, premises_code, if(active_indicator IS NULL, 'not_null', 'domain') AS violation,
    active_indicator, count(*) AS row_count
FROM premises
WHERE source_table IN ('retailer_site', 'customer_store') AND coalesce(active_indicator NOT IN (0, 1), true)
GROUP BY ALL
