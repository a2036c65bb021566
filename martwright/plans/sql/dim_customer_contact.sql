-- The contact versions, without surrogate keys.
-- uses: dim_customer_site
WITH sites AS (
    SELECT site_code, valid_from, valid_till, min(extract_date) AS first_extract
    FROM dim_customer_site JOIN premises
        ON premises_code = site_code AND source_table IN ('customer_store', 'retailer_site')
    GROUP BY ALL
), snapshots AS (
    SELECT DISTINCT person_code AS customer_contact_code, extract_date, struct_pack(
        site_code := coalesce(site_code, -1), site_from := valid_from,
        name := nullif(concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')), ''),
        job_position_en := position_en, extension, fax, e_mail := email, gender
    ) AS state
    FROM person LEFT JOIN sites ON site_code = premises_code AND first_extract <= extract_date
        AND valid_from <= extract_date AND extract_date < coalesce(valid_till, 'infinity')
    WHERE source_table = 'customer_contact'
), changes AS (
    SELECT *, if(row_number() OVER timeline = 1, DATE '1900-01-01', extract_date) AS valid_from
    FROM snapshots
    WINDOW timeline AS (PARTITION BY customer_contact_code ORDER BY extract_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT customer_contact_code, state.*, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_contact_code ORDER BY valid_from) AS valid_till
FROM changes
