-- Distinct events by day of arrival.
SELECT received_at::DATE AS received_day,
    count(*) FILTER (is_complete) AS accepted,
    count(*) FILTER (NOT is_complete) AS rejected,
    count(*) FILTER (is_complete AND received_at > event_time + INTERVAL 1 HOUR) AS late
FROM (
    SELECT *,
        employee_id IS NOT NULL AND entitlement_id IS NOT NULL AND event_time IS NOT NULL AS is_complete
    FROM usage_event
)
GROUP BY ALL
