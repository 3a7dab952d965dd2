-- The assignments that have any finding.
SELECT employee_id, entitlement_id, app_id, owner_department, is_leaver, is_dormant, is_mover,
    if(is_leaver, 'HIGH', 'MEDIUM') AS risk_level
FROM detail
WHERE is_leaver OR is_dormant OR is_mover
