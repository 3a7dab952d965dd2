-- Access held at the end on the applications of a person's former departments.
SELECT employee_id, entitlement_id, app_id, department AS current_department,
    owner_department AS former_department
FROM final_pair
JOIN final_person USING (employee_id)
JOIN catalogue USING (entitlement_id)
SEMI JOIN (SELECT employee_id, department AS owner_department FROM person_record)
    USING (employee_id, owner_department)
WHERE status <> 'leaver' AND owner_department NOT IN (department, 'IT Ops')
