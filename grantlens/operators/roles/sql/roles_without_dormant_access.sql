-- The holders that each role name keeps when dormant access goes.
SELECT department, entitlement_name, headcount, holders, count(employee_id) AS remaining_holders,
    10 * remaining_holders >= 7 * headcount AS stays
FROM role_name
LEFT JOIN (
    SELECT DISTINCT department, entitlement_name, employee_id
    FROM active JOIN assignment USING (employee_id) JOIN entitlements USING (entitlement_id)
    WHERE last_used_date IS NULL OR DATE '2026-09-01' - last_used_date < 180
) USING (department, entitlement_name)
GROUP BY department, entitlement_name, headcount, holders
