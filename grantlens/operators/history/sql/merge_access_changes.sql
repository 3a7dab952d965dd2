-- The pairs whose last period is still open, dated by its start.
SELECT employee_id, entitlement_id,
    if(held_from IS NULL, granted_date, held_from::DATE) AS granted_date,
    if(held_from IS NULL, last_used_date, NULL) AS last_used_date
FROM access_period LEFT JOIN assignment USING (employee_id, entitlement_id)
WHERE held_until IS NULL
