-- The findings of the snapshot and of the unchecked extract, side by side.
WITH
extracted AS (
    SELECT employee_id, entitlement_id, staged_employees.status, department, owner_department,
        CASE WHEN last_used_date SIMILAR TO '\d{4}-\d\d-\d\d' AND last_used_date >= '0001'
             THEN try_cast(last_used_date AS DATE) END AS last_used_date
    FROM staged_assignments
    JOIN staged_employees USING (employee_id)
    JOIN staged_entitlements USING (entitlement_id)
    JOIN staged_applications USING (app_id)
),
audited (audit, employee_id, entitlement_id, leaver, dormant, mover) AS (
    SELECT 1, employee_id, entitlement_id, is_leaver, is_dormant, is_mover FROM detail
    UNION ALL
    SELECT 2, employee_id, entitlement_id, status = 'leaver', DATE '2026-12-01' - last_used_date >= 180,
        status = 'mover' AND owner_department NOT IN (department, 'IT Ops')
    FROM extracted
)
SELECT finding, employee_id, entitlement_id,
    CASE WHEN max(audit) = 1 THEN 'resolved' WHEN min(audit) = 2 THEN 'new' ELSE 'persisting' END AS trend
FROM audited UNPIVOT (applies FOR finding IN (leaver, dormant, mover))
WHERE applies
GROUP BY ALL
