-- Which departments hold access to whose applications.
SELECT department, owner_department, count(*) AS assignments,
    count(DISTINCT employee_id) AS employees, count(DISTINCT app_id) AS applications
FROM detail
GROUP BY ALL
