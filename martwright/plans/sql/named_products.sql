-- Every product with the names of its type and line.
SELECT product.*, t.code_name AS product_type_en, l.code_name AS product_line_en
FROM product
LEFT JOIN code_list AS t ON t.source_table = 'product_type' AND t.code = product_type_code
LEFT JOIN code_list AS l ON l.source_table = 'product_line' AND l.code = t.parent_code
