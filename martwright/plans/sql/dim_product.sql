-- The product dimension and its unknown member.
-- uses: named_products, readable_dates
SELECT product_number, day AS introduction_date, product_name, product_type_en, product_line_en,
    product_image, language, description
FROM named_products LEFT JOIN readable_dates ON text = introduction_date
UNION ALL BY NAME
SELECT -1 AS product_number WHERE -1 NOT IN (SELECT product_number FROM product)
