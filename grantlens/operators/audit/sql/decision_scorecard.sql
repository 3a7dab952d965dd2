-- Final decisions by who made them, set against the audits' findings.
SELECT reviewer_id, count(*) AS decisions, count(*) FILTER (decision = 'keep') AS kept,
    count(*) FILTER (is_leaver OR is_dormant OR is_mover) AS flagged,
    count(*) FILTER (decision = 'keep' AND (is_leaver OR is_dormant OR is_mover)) AS flagged_kept,
    flagged_kept / nullif(flagged, 0) AS flagged_kept_share
FROM (
    SELECT * FROM review_decisions
    WHERE decision IN ('keep', 'revoke')
        AND employee_id IS NOT NULL AND entitlement_id IS NOT NULL AND decided_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, entitlement_id ORDER BY decided_at DESC, review_id DESC) = 1
)
LEFT JOIN detail USING (employee_id, entitlement_id)
GROUP BY reviewer_id
