-- The report's section on leavers.
SELECT employee_id, name, department, leave_date, app_name, entitlement_name, last_used_date,
    'HIGH' AS risk_level
FROM detail
WHERE is_leaver
