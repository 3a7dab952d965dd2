-- The coverage of the names that are in a role.
SELECT department, entitlement_name, holders, headcount AS total_dept_employees,
    holders / headcount AS coverage_pct
FROM role_name
