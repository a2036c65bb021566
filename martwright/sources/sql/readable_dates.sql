-- Every date text in the sources that names a real day from 1900 to 2099, with that day.
WITH texts AS (
    SELECT order_date AS text FROM order_header
    UNION SELECT return_date FROM returned_item
    UNION SELECT introduction_date FROM product
    UNION SELECT date_hired FROM person
)
SELECT text,
    CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') THEN 'iso'
        WHEN regexp_full_match(text, ' *[0-9]{2}-[0-9]{2}-[0-9]{4} *') THEN 'day_first'
    END AS form,
    CASE form WHEN 'iso' THEN try_strptime(trim(text), '%Y-%m-%d')
        WHEN 'day_first' THEN try_strptime(trim(text), '%d-%m-%Y')
    END::DATE AS day
FROM texts
WHERE year(day) BETWEEN 1900 AND 2099
