-- Unreadable dates, unknown statuses and dates out of order in the snapshot.
WITH checks (table_name, row_key, outcomes) AS (
    SELECT 'employees', concat(employee_id), [
        ('hire_date', 'bad_date', typed.hire_date IS NULL),
        ('leave_date', 'bad_date', typed.leave_date IS NULL AND raw.leave_date IS NOT NULL),
        ('leave_date', 'date_order', typed.leave_date < typed.hire_date),
        ('status', 'unknown_status', raw.status NOT IN ('active', 'leaver', 'mover'))]
    FROM employees AS raw JOIN person AS typed USING (employee_id)
    UNION ALL
    SELECT 'applications', concat(app_id), [
        ('onboarded_date', 'bad_date', onboarded_date IS NULL),
        ('status', 'unknown_status', status NOT IN ('active', 'retired'))]
    FROM application
    UNION ALL
    SELECT 'access_assignments', concat(employee_id, ':', entitlement_id), [
        ('granted_date', 'bad_date', typed.granted_date IS NULL),
        ('last_used_date', 'bad_date', typed.last_used_date IS NULL AND raw.last_used_date IS NOT NULL),
        ('last_used_date', 'date_order', typed.last_used_date < typed.granted_date)]
    FROM access_assignments AS raw JOIN assignment AS typed USING (employee_id, entitlement_id)
)
SELECT table_name, row_key, outcome[1] AS column_name, outcome[2] AS problem
FROM (SELECT *, unnest(outcomes) AS outcome FROM checks)
WHERE outcome[3]
