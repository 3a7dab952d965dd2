-- The people who hold their department's whole role.
SELECT department, employee_id
FROM profile JOIN department_role USING (department)
WHERE list_has_all(names, role)
