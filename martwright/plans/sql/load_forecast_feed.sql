-- The forecasts of the files that load.
-- uses: well_formed_lines, feed_load_audit
SELECT key[1] AS product_number, key[2] AS year, key[3] AS month, amount AS expected_volume
FROM well_formed_lines JOIN feed_load_audit USING (source_table, file_name)
WHERE source_table = 'product_forecast' AND status = 'loaded'
