-- The loaded stock counts of listed products and valid months.
-- uses: load_inventory_feed
SELECT inventory_year::INT AS inventory_year, inventory_month::INT AS inventory_month, product_number, inventory_count
FROM load_inventory_feed SEMI JOIN product USING (product_number)
WHERE inventory_year BETWEEN 1900 AND 2099 AND inventory_month BETWEEN 1 AND 12
