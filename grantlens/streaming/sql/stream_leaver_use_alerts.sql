-- Successful uses by leavers.
SELECT event_id, employee_id, entitlement_id, app_name, event_time,
    event_time::DATE - leave_date AS days_since_leaving
FROM successful_use JOIN person USING (employee_id) LEFT JOIN catalogue USING (entitlement_id)
WHERE status = 'leaver'
