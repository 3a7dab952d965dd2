-- Each account's uses, split wherever more than thirty minutes pass.
WITH
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (
        PARTITION BY employee_id ORDER BY event_time) + INTERVAL 30 MINUTE, true) AS is_first
    FROM successful_use
    WHERE employee_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(is_first::INTEGER) OVER (PARTITION BY employee_id ORDER BY event_time) AS number
    FROM marked
)
SELECT employee_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, count(DISTINCT entitlement_id) AS entitlements
FROM numbered
GROUP BY employee_id, number
