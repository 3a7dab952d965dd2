-- The access that leavers still hold.
SELECT employee_id, employee_name, department, leave_date, app_name, entitlement_name,
    granted_date, last_used_date
FROM detail
WHERE is_leaver
