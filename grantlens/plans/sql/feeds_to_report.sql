-- The headline metrics of the snapshot, and of what the feeds make of it by the next review.
WITH
people AS (
    SELECT * FROM person_record WHERE coalesce(changed_at < TIMESTAMP '2026-12-01', true)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
pairs AS (
    SELECT employee_id, entitlement_id, greatest(CASE WHEN held_from IS NULL THEN last_used_date END, (
        SELECT max(event_time)::DATE FROM successful_use AS used
        WHERE used.employee_id = access_period.employee_id AND used.entitlement_id = access_period.entitlement_id
            AND event_time < TIMESTAMP '2026-12-01' AND coalesce(event_time >= held_from, true))) AS last_used
    FROM access_period LEFT JOIN assignment USING (employee_id, entitlement_id)
    WHERE coalesce(held_from < TIMESTAMP '2026-12-01', true) AND coalesce(held_until >= TIMESTAMP '2026-12-01', true)
),
joined AS (FROM pairs JOIN people USING (employee_id) JOIN catalogue USING (entitlement_id)),
advanced (metric, value_after) AS (
    SELECT 'Total Employees', count(*) FROM people
    UNION ALL
    SELECT 'Active Employees', count(*) FROM people WHERE status = 'active'
    UNION ALL
    SELECT 'Leavers with Active Access', count(*) FROM people SEMI JOIN pairs USING (employee_id) WHERE status = 'leaver'
    UNION ALL
    SELECT 'Dormant Access (180+ Days)', count(*) FROM pairs WHERE DATE '2026-12-01' - last_used >= 180
    UNION ALL
    SELECT 'Unused Applications', count(*)
    FROM applications WHERE app_id NOT IN (SELECT app_id FROM joined WHERE status = 'active')
    UNION ALL
    SELECT 'Mover Privilege Creep Issues', count(*)
    FROM joined WHERE status = 'mover' AND owner_department NOT IN (department, 'IT Ops')
)
SELECT metric, value AS value_before, value_after FROM summary JOIN advanced USING (metric)
