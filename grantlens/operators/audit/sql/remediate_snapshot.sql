-- Flagged assignments, then the applications left unused with all that hangs on them.
WITH
flagged AS (
    SELECT employee_id, entitlement_id,
        CASE WHEN is_leaver THEN 'leaver' WHEN is_dormant THEN 'dormant' ELSE 'mover' END AS reason
    FROM detail WHERE is_leaver OR is_dormant OR is_mover
),
emptied AS (
    SELECT app_id FROM applications
    EXCEPT SELECT app_id FROM detail WHERE employee_status = 'active' AND NOT is_dormant
)
SELECT 'access_assignments' AS table_name, concat(employee_id, ':', entitlement_id) AS row_key, reason FROM flagged
UNION ALL
SELECT 'applications', concat(app_id), 'unused_application' FROM emptied
UNION ALL
SELECT 'entitlements', concat(entitlement_id), 'unused_application' FROM entitlements JOIN emptied USING (app_id)
UNION ALL
SELECT 'access_assignments', concat(employee_id, ':', entitlement_id), 'unused_application'
FROM access_assignments JOIN entitlements USING (entitlement_id) JOIN emptied USING (app_id)
ANTI JOIN flagged USING (employee_id, entitlement_id)
