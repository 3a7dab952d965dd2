-- Foreign keys in the extract that match no parent.
SELECT 'entitlements' AS table_name, concat(entitlement_id) AS row_key,
    'app_id' AS column_name, app_id AS missing_id
FROM staged_entitlements ANTI JOIN staged_applications USING (app_id)
WHERE app_id IS NOT NULL
UNION ALL
SELECT 'access_assignments', concat(employee_id, ':', entitlement_id), 'employee_id', employee_id
FROM staged_assignments ANTI JOIN staged_employees USING (employee_id)
WHERE employee_id IS NOT NULL
UNION ALL
SELECT 'access_assignments', concat(employee_id, ':', entitlement_id), 'entitlement_id', entitlement_id
FROM staged_assignments ANTI JOIN staged_entitlements USING (entitlement_id)
WHERE entitlement_id IS NOT NULL
