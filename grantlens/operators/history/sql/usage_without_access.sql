-- Successful uses whose pair's latest record at that moment is not a grant.
WITH standing AS (
    SELECT *, coalesce(changed_at, TIMESTAMP '-infinity') AS event_time FROM access_record
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, entitlement_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT event_id, employee_id, entitlement_id, event_time, changed_at AS revoked_at
FROM successful_use ASOF LEFT JOIN standing USING (employee_id, entitlement_id, event_time)
WHERE employee_id IS NOT NULL AND entitlement_id IS NOT NULL AND change_type IS DISTINCT FROM 'grant'
