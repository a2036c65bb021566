-- Each representative's own turnover and that of their team.
-- uses: reporting_chains, priced_lines
WITH sold AS (SELECT sales_staff_code AS member, sum(turnover) AS amount FROM priced_lines GROUP BY ALL)
SELECT above AS sales_representative_code, count(*) AS team_size,
    coalesce(sum(amount) FILTER (steps = 0), 0)::DECIMAL(25, 2) AS own_turnover,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS team_turnover
FROM reporting_chains LEFT JOIN sold USING (member)
GROUP BY ALL
