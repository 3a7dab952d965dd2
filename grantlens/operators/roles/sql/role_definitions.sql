-- Each role's name, contents and size.
SELECT department, department || ' Business Role' AS proposed_role_name,
    list_aggregate(role, 'string_agg', ', ') AS entitlements_included, len(role) AS role_size
FROM department_role
