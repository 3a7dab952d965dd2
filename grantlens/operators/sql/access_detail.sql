-- Every assignment whose employee, entitlement and application exist.
SELECT employee_id, employee_name, department, employee_status, leave_date, app_id, app_name,
    owner_department, app_status, entitlement_id, entitlement_name, granted_date, last_used_date
FROM detail
