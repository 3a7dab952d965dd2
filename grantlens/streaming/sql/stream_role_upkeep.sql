-- The names in a department's role before all changes or after them.
WITH
final_active AS (SELECT * FROM final_person WHERE status = 'active'),
final_staffing AS (SELECT department, count(*) AS people FROM final_active GROUP BY ALL),
final_coverage AS (
    SELECT department, entitlement_name, count(DISTINCT employee_id) AS owners
    FROM final_active JOIN final_pair USING (employee_id) JOIN entitlements USING (entitlement_id)
    GROUP BY ALL
)
SELECT department, entitlement_name, coalesce(owners, 0) AS holders, coalesce(people, 0) AS headcount,
    CASE WHEN was_in_role IS NULL THEN 'added' WHEN 10 * owners >= 7 * people THEN 'kept'
        ELSE 'dropped' END AS drift
FROM (SELECT department, entitlement_name, true AS was_in_role FROM role_name)
FULL JOIN final_coverage USING (department, entitlement_name)
LEFT JOIN final_staffing USING (department)
WHERE was_in_role OR 10 * owners >= 7 * people
