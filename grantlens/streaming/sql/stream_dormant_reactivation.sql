-- Assignments whose first use in the feed follows 180 or more idle days.
SELECT employee_id, entitlement_id, event_id, event_time,
    event_time::DATE - last_used_date AS days_inactive
FROM assignment JOIN successful_use USING (employee_id, entitlement_id)
QUALIFY days_inactive >= 180
    AND row_number() OVER (PARTITION BY employee_id, entitlement_id ORDER BY event_time, event_id) = 1
