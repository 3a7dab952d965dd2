-- Ten-minute windows, one every five minutes, in which an account is refused five times or more.
SELECT employee_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(earlier) AS window_start,
    count(*) AS denials, count(DISTINCT entitlement_id) AS entitlements
FROM (SELECT *, unnest([0, 5]) AS earlier FROM usage_event)
WHERE outcome = 'denied' AND employee_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
