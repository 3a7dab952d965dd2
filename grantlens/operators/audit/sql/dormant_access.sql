-- Dormant assignments with their age.
SELECT employee_id, employee_name, department, app_name, entitlement_name, last_used_date,
    DATE '2026-09-01' - last_used_date AS days_inactive
FROM detail
WHERE is_dormant
