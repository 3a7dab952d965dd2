-- Each application's use by the hour.
SELECT app_id, date_trunc('hour', event_time) AS hour_start, count(*) AS events,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'denied') AS denials,
    count(DISTINCT employee_id) FILTER (outcome = 'success') AS users
FROM usage_event JOIN catalogue USING (entitlement_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
