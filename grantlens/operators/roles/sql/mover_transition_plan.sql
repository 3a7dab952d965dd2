-- What to grant to each mover and what to take away.
WITH
mover AS (SELECT employee_id, department FROM employees WHERE status = 'mover'),
owned AS (SELECT * FROM access_assignments JOIN entitlements USING (entitlement_id))
SELECT employee_id, entitlement_name, department, 'grant' AS change_type
FROM mover JOIN role_name USING (department) ANTI JOIN owned USING (employee_id, entitlement_name)
UNION
SELECT employee_id, entitlement_name, department, 'revoke'
FROM detail ANTI JOIN role_name USING (department, entitlement_name)
WHERE is_mover
