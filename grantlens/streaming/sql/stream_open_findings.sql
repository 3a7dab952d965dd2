-- The leaver and mover findings once every change has been applied.
SELECT employee_id, entitlement_id, app_id, department, status AS finding
FROM final_pair JOIN final_person USING (employee_id) JOIN catalogue USING (entitlement_id)
WHERE status = 'leaver' OR (status = 'mover' AND owner_department NOT IN (department, 'IT Ops'))
