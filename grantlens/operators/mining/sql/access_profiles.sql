-- Each distinct set of names that active employees hold.
SELECT min(employee_id) AS profile_id, names AS entitlement_names, count(*) AS employees,
    count(DISTINCT department) AS departments
FROM profile
GROUP BY names
