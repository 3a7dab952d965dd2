-- The periods of access that were open when the day of the next review began.
SELECT employee_id, entitlement_id, held_from AS granted_at, change_id
FROM access_period
WHERE coalesce(held_from < TIMESTAMP '2026-12-01', true) AND coalesce(held_until >= TIMESTAMP '2026-12-01', true)
