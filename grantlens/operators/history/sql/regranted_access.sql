-- Revokes of held pairs, each with the pair's next grant if that came within 14 days.
SELECT change_id AS revoke_change_id, employee_id, entitlement_id, changed_at AS revoked_at,
    arg_min(change_id, (changed_at, change_id)) FILTER (change_type = 'grant') OVER later AS grant_change_id,
    min(changed_at) FILTER (change_type = 'grant') OVER later AS regranted_at,
    (epoch_us(regranted_at) - epoch_us(changed_at)) / 3600e6 AS gap_hours
FROM access_record
WINDOW in_order AS (PARTITION BY employee_id, entitlement_id ORDER BY changed_at NULLS FIRST, change_id),
    later AS (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY change_type = 'revoke' AND lag(change_type) OVER in_order = 'grant' AND gap_hours < 336
