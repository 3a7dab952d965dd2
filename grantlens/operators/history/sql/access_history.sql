-- The numbered periods in which each pair was held.
SELECT employee_id, entitlement_id,
    row_number() OVER (
        PARTITION BY employee_id, entitlement_id ORDER BY held_from NULLS FIRST, change_id
    )::INTEGER AS period,
    held_from, held_until
FROM access_period
