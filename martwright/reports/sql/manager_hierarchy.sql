-- Where each reporting line ends.
-- uses: reporting_chains
SELECT member AS sales_representative_code,
    coalesce(max(if(next_up IS NULL, 'rooted', 'orphaned')) FILTER (is_top), 'loop') AS chain_status,
    max(above) FILTER (is_top) AS top_code, max(steps) FILTER (is_top)::INT AS depth,
    (SELECT count(*) FROM reporting_chains AS below WHERE below.above = own.member AND below.steps = 1)
        AS direct_reports
FROM reporting_chains AS own
GROUP BY member
