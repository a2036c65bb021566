-- The store versions, without surrogate keys, and what the latest extract did to each.
-- uses: scd2_backfill
WITH stores AS (
    SELECT source_table, premises_code, min(extract_date) AS first_extract, max(max(extract_date)) OVER () AS latest
    FROM premises WHERE source_table = 'customer_store' GROUP BY source_table, premises_code
)
SELECT * EXCLUDE (source_table, version_no, first_extract, latest),
    CASE WHEN latest IN (valid_from, first_extract) THEN 'opened' WHEN valid_till = latest THEN 'closed' ELSE 'kept'
    END AS outcome
FROM scd2_backfill JOIN stores USING (source_table, premises_code)
