-- Each assignment once for every reason why the standard audits overlook its risk.
SELECT employee_id, entitlement_id, 'unknown_employee' AS reason
FROM assignment ANTI JOIN person USING (employee_id)
UNION ALL
SELECT employee_id, entitlement_id, 'uncatalogued'
FROM assignment ANTI JOIN catalogue USING (entitlement_id)
UNION ALL
SELECT employee_id, entitlement_id, 'never_used'
FROM assignment WHERE last_used_date IS NULL AND DATE '2026-09-01' - granted_date >= 180
UNION ALL
SELECT employee_id, entitlement_id, 'retired_application'
FROM assignment JOIN catalogue USING (entitlement_id) WHERE app_status = 'retired'
UNION ALL
SELECT employee_id, entitlement_id, 'used_after_leaving'
FROM assignment JOIN person USING (employee_id) WHERE status = 'leaver' AND last_used_date > leave_date
