-- Each role with the number of people whom it covers in full.
SELECT department, department || ' Business Role' AS proposed_role_name,
    list_aggregate(role, 'string_agg', ', ') AS entitlements_included,
    printf('%d / %d employees (%.1f%%)', covered, headcount, covered / headcount * 100)
        AS employees_covered
FROM (
    SELECT department, headcount, role, count(*) FILTER (list_has_all(names, role)) AS covered
    FROM profile JOIN department_role USING (department)
    GROUP BY ALL
)
