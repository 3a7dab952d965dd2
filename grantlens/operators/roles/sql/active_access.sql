-- Active employees' assignments of existing entitlements.
SELECT employee_id, department, entitlement_id, entitlement_name
FROM active JOIN access_assignments USING (employee_id) JOIN entitlements USING (entitlement_id)
