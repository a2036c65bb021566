-- The geography of every country code in either system.
SELECT coalesce(crm.code, sales.code) AS country_code, territory.code_name AS territory_name_en, crm.flag_image,
    sales.currency_name, sales.language, coalesce(crm.code_name, sales.code_name) AS country
FROM (SELECT * FROM code_list WHERE source_table = 'crm_country') AS crm
FULL JOIN (SELECT * FROM code_list WHERE source_table = 'country') AS sales ON sales.code = crm.code
LEFT JOIN code_list AS territory ON territory.source_table = 'sales_territory' AND territory.code = crm.parent_code
