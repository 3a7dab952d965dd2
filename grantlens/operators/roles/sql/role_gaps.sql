-- The role names that each active employee lacks, with the entitlement most held under that name.
SELECT employee_id, entitlement_name, department, entitlement_id
FROM active
JOIN role_name USING (department)
JOIN (
    SELECT department, entitlement_name, entitlement_id
    FROM active JOIN access_assignments USING (employee_id) JOIN entitlements USING (entitlement_id)
    GROUP BY department, entitlement_name, entitlement_id
    QUALIFY row_number() OVER (
        PARTITION BY department, entitlement_name ORDER BY count(*) DESC, entitlement_id) = 1
) USING (department, entitlement_name)
ANTI JOIN held USING (employee_id, entitlement_name)
