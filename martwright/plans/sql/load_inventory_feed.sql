-- The stock counts of the files that load.
-- uses: well_formed_lines, feed_load_audit
SELECT key[1] AS inventory_year, key[2] AS inventory_month, key[3] AS product_number, amount AS inventory_count
FROM well_formed_lines JOIN feed_load_audit USING (source_table, file_name)
WHERE source_table = 'inventory_levels' AND status = 'loaded'
