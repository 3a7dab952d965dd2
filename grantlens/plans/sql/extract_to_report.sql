-- The headline metrics of the cleaned extract, as of the next review.
WITH
people AS (
    SELECT * FROM (
        SELECT DISTINCT * FROM staged_employees WHERE COLUMNS(* EXCLUDE (leave_date)) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
),
apps AS (
    SELECT * FROM (SELECT DISTINCT * FROM staged_applications WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY app_id) = 1
),
rights AS (
    SELECT * FROM (SELECT DISTINCT * FROM staged_entitlements WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY entitlement_id) = 1
),
pairs AS (
    SELECT employee_id, entitlement_id,
        CASE WHEN last_used_date SIMILAR TO '\d{4}-\d\d-\d\d' AND last_used_date >= '0001'
             THEN try_cast(last_used_date AS DATE) END AS last_used_date
    FROM (
        SELECT DISTINCT * FROM staged_assignments WHERE COLUMNS(* EXCLUDE (last_used_date)) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY employee_id, entitlement_id) = 1
),
joined AS (
    SELECT people.status, department, app_id, owner_department
    FROM pairs JOIN people USING (employee_id) JOIN rights USING (entitlement_id) JOIN apps USING (app_id)
)
SELECT 'Total Employees' AS metric, count(*) AS value FROM people
UNION ALL
SELECT 'Active Employees', count(*) FROM people WHERE status = 'active'
UNION ALL
SELECT 'Leavers with Active Access', count(*)
FROM people SEMI JOIN pairs USING (employee_id) WHERE status = 'leaver'
UNION ALL
SELECT 'Dormant Access (180+ Days)', count(*) FROM pairs WHERE DATE '2026-12-01' - last_used_date >= 180
UNION ALL
SELECT 'Unused Applications', count(*)
FROM apps WHERE app_id NOT IN (SELECT app_id FROM joined WHERE status = 'active')
UNION ALL
SELECT 'Mover Privilege Creep Issues', count(*)
FROM joined WHERE status = 'mover' AND owner_department NOT IN (department, 'IT Ops')
