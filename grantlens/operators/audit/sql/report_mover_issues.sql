-- The report's section on privilege creep.
SELECT employee_id, name, department AS current_department,
    owner_department AS app_owner_department, app_name, entitlement_name, granted_date
FROM detail
WHERE is_mover
