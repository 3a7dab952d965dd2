-- How long each new leaver's access took to go.
WITH
departure AS (
    SELECT employee_id, min(changed_at) AS left_at FROM person_change
    WHERE status = 'leaver'
        AND employee_id NOT IN (SELECT employee_id FROM employees WHERE status = 'leaver')
    GROUP BY ALL
),
kept AS (
    SELECT employee_id, entitlement_id,
        (SELECT min(later.changed_at) FROM access_change AS later
         WHERE later.employee_id = record.employee_id AND later.entitlement_id = record.entitlement_id
             AND later.change_type = 'revoke' AND later.changed_at > left_at) AS revoked_at
    FROM access_record AS record JOIN departure USING (employee_id)
    WHERE changed_at IS NULL OR changed_at <= left_at
    QUALIFY change_type = 'grant' AND row_number() OVER (
        PARTITION BY employee_id, entitlement_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT employee_id, left_at, count(entitlement_id) AS held, count(revoked_at) AS revoked,
    CASE WHEN held = 0 THEN left_at WHEN held = revoked THEN max(revoked_at) END AS cleared_at,
    (epoch_us(cleared_at) - epoch_us(left_at)) / 3600000000 AS lag_hours
FROM departure LEFT JOIN kept USING (employee_id)
GROUP BY employee_id, left_at
