-- Each grant with its pair's first use in the 336 hours that follow.
SELECT change_id, employee_id, entitlement_id, changed_at AS granted_at,
    min(event_time) FILTER (
        event_time >= changed_at AND event_time < changed_at + INTERVAL 336 HOUR) AS first_used_at
FROM access_change LEFT JOIN successful_use USING (employee_id, entitlement_id)
WHERE change_type = 'grant'
GROUP BY ALL
