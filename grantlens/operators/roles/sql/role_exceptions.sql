-- Each active employee's names inside and outside their department's role.
SELECT employee_id, department, len(names) AS names_held,
    len(names) - len(exceptions) AS names_in_role, exceptions,
    names_in_role / nullif(names_held, 0) AS explained_share
FROM (
    SELECT *, [name FOR name IN names IF NOT list_contains(coalesce(role, []), name)] AS exceptions
    FROM profile LEFT JOIN department_role USING (department)
)
