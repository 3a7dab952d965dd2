-- The first verdict that applies to each grant.
SELECT change_id, employee_id, entitlement_id,
    CASE
        WHEN status IS NULL OR app_status IS NULL THEN 'unknown'
        WHEN status = 'leaver' THEN 'leaver'
        WHEN app_status = 'retired' THEN 'retired'
        WHEN status = 'mover' AND owner_department NOT IN (department, 'IT Ops') THEN 'mover'
        WHEN holders IS NOT NULL THEN 'in_role'
        ELSE 'exception'
    END AS verdict
FROM (SELECT DISTINCT change_id, employee_id, entitlement_id FROM access_changes WHERE change_type = 'grant')
LEFT JOIN person USING (employee_id)
LEFT JOIN catalogue USING (entitlement_id)
LEFT JOIN role_name USING (department, entitlement_name)
