-- The sales targets of the files that load.
-- uses: well_formed_lines, feed_load_audit
SELECT key[1] AS sales_staff_code, key[2] AS sales_year, key[3] AS sales_period, retailer_name,
    key[4] AS product_number, amount AS sales_target, key[5] AS retailer_code
FROM well_formed_lines JOIN feed_load_audit USING (source_table, file_name)
WHERE source_table = 'sales_target' AND status = 'loaded'
