-- Every current representative with each person at or above them, and the steps in between.
-- uses: latest_people
WITH RECURSIVE roster AS (
    SELECT DISTINCT person_code, manager_code FROM latest_people WHERE source_table = 'sales_representative'
), walk (member, above, next_up, path) AS (
    SELECT person_code, person_code, manager_code, [person_code] FROM roster
    UNION ALL
    SELECT member, person_code, manager_code, list_append(path, person_code)
    FROM walk JOIN roster ON person_code = next_up
    WHERE NOT list_contains(path, person_code)
)
SELECT member, above, next_up, len(path) - 1 AS steps,
    next_up IS NULL OR next_up NOT IN (SELECT person_code FROM roster) AS is_top
FROM walk
