-- Leavers and their access as they stood at the end of each day of the quarter.
WITH
calendar AS (
    SELECT unnest(generate_series(DATE '2026-09-01', DATE '2026-11-30', INTERVAL 1 DAY))::DATE AS day
),
gone AS (
    SELECT day, employee_id
    FROM calendar JOIN person_record ON changed_at IS NULL OR changed_at::DATE <= day
    QUALIFY status = 'leaver' AND row_number() OVER (
        PARTITION BY day, employee_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT day, count(DISTINCT gone.employee_id) AS leavers,
    count(DISTINCT access_period.employee_id) AS leavers_with_access,
    count(entitlement_id) AS assignments
FROM calendar
LEFT JOIN gone USING (day)
LEFT JOIN access_period ON access_period.employee_id = gone.employee_id
    AND coalesce(held_from::DATE, DATE '-infinity') <= day
    AND coalesce(held_until::DATE, DATE 'infinity') > day
GROUP BY day
