-- The report's section on dormant access.
SELECT employee_id, name, department, app_name, entitlement_name, last_used_date,
    DATE '2026-09-01' - last_used_date AS days_inactive
FROM detail
WHERE is_dormant
