-- Ratings per year and position.
-- uses: fact_satisfaction, dim_sales_representative
SELECT year, position_en, satisfaction_type_code, code_name AS satisfaction_type_description, count(*) AS rating_count,
    count(*) / sum(count(*)) OVER (PARTITION BY year, position_en) AS share
FROM fact_satisfaction
JOIN dim_sales_representative ON staff_code = sales_representative_code AND valid_from = staff_from
JOIN code_list ON source_table = 'satisfaction_type' AND code = satisfaction_type_code
GROUP BY 1, 2, 3, 4
