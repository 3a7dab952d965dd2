-- Movers' assignments on the applications of other departments.
SELECT employee_id, employee_name, department AS current_department,
    owner_department AS app_owner_department, app_name, entitlement_name, granted_date
FROM detail
WHERE is_mover
