-- Periods of plan, stock and staff rows that the calendar lacks.
-- uses: used_periods, dim_calendar
SELECT table_name, year AS period_year, month AS period_month, count(*) AS row_count
FROM used_periods AS used
WHERE table_name NOT IN ('order_header', 'returned_item') AND year IS NOT NULL
    AND NOT EXISTS (FROM dim_calendar AS known WHERE known.year = used.year AND known.month = coalesce(used.month, 1))
GROUP BY ALL
