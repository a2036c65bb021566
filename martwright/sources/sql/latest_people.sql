-- Each source table's rows of its own latest extract, repeats included.
SELECT * FROM person
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY source_table)
