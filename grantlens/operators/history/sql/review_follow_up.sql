-- What became of the pairs whose final decision was to revoke.
SELECT *,
    (SELECT min(changed_at) FROM access_change AS change
     WHERE change.employee_id = final.employee_id AND change.entitlement_id = final.entitlement_id
         AND change_type = 'revoke' AND changed_at >= decided_at) AS revoked_at,
    EXISTS (
        SELECT 1 FROM staged_assignments AS found
        WHERE found.employee_id = final.employee_id AND found.entitlement_id = final.entitlement_id
    ) AS still_present
FROM (
    SELECT employee_id, entitlement_id, review_id, make_timestamp(epoch_us(decided_at)) AS decided_at
    FROM review_decisions
    WHERE decision IN ('keep', 'revoke')
        AND employee_id IS NOT NULL AND entitlement_id IS NOT NULL AND decided_at IS NOT NULL
    QUALIFY decision = 'revoke' AND row_number() OVER (
        PARTITION BY employee_id, entitlement_id ORDER BY decided_at DESC, review_id DESC) = 1
) AS final
