-- The pairs that are expected or found in the extract, but not both.
SELECT employee_id, entitlement_id,
    CASE change_type WHEN 'grant' THEN 'missing' WHEN 'revoke' THEN 'revoke_failed'
        ELSE 'unapproved' END AS problem,
    change_id
FROM (
    SELECT * FROM access_record
    WHERE changed_at IS NULL OR changed_at < TIMESTAMP '2026-12-01'
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, entitlement_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
FULL JOIN (
    SELECT DISTINCT employee_id, entitlement_id, true AS is_found FROM staged_assignments
    WHERE employee_id IS NOT NULL AND entitlement_id IS NOT NULL
) USING (employee_id, entitlement_id)
WHERE coalesce(change_type = 'grant', false) <> coalesce(is_found, false)
