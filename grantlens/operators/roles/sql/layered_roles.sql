-- The names that qualify in a group but in no group above it.
WITH
company AS (
    SELECT *, (SELECT count(*) FROM active) AS headcount FROM name_holders
    WHERE 10 * holders >= 7 * (SELECT count(*) FROM active)
),
title AS (
    SELECT department, job_title, entitlement_name, count(*) AS holders, headcount
    FROM held
    JOIN (SELECT department, job_title, count(*) AS headcount FROM active GROUP BY ALL)
        USING (department, job_title)
    GROUP BY ALL
    HAVING 10 * holders >= 7 * headcount
)
SELECT 'job_title' AS layer, *
FROM title
ANTI JOIN company USING (entitlement_name)
ANTI JOIN role_name USING (department, entitlement_name)
UNION ALL BY NAME
SELECT 'department' AS layer, * FROM role_name ANTI JOIN company USING (entitlement_name)
UNION ALL BY NAME
SELECT 'company' AS layer, * FROM company
