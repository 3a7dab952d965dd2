-- The six headline metrics for each department.
SELECT unit AS department,
    (SELECT count(*) FROM person WHERE department = unit) AS total_employees,
    (SELECT count(*) FROM active WHERE department = unit) AS active_employees,
    (SELECT count(*) FROM person SEMI JOIN assignment USING (employee_id)
     WHERE department = unit AND status = 'leaver') AS leavers_with_access,
    (SELECT count(*) FROM person JOIN assignment USING (employee_id)
     WHERE department = unit AND DATE '2026-09-01' - last_used_date >= 180) AS dormant_assignments,
    (SELECT count(*) FROM detail WHERE department = unit AND is_mover) AS mover_issues,
    (SELECT count(*) FROM unused_application WHERE owner_department = unit) AS unused_applications
FROM (SELECT department AS unit FROM employees UNION SELECT owner_department FROM applications)
