-- Spellings of a department other than its most used one.
SELECT department,
    first_value(department) OVER (
        PARTITION BY lower(nfc_normalize(trim(department, ' '))) ORDER BY count(*) DESC, department
    ) AS usual_spelling,
    count(employee_id) AS employees, count(app_id) AS applications
FROM (
    SELECT department, employee_id FROM employees
    UNION ALL BY NAME SELECT owner_department AS department, app_id FROM applications
)
GROUP BY department
QUALIFY department <> usual_spelling
