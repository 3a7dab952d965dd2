-- The share of each department that holds each name.
SELECT department, entitlement_name, holders, headcount AS total_dept_employees,
    holders / headcount AS coverage_pct, 10 * holders >= 7 * headcount AS in_role
FROM coverage
