-- Names held by at most a tenth of the people with the same department and title.
SELECT employee_id, entitlement_name, department, job_title,
    count(*) OVER (PARTITION BY department, job_title, entitlement_name) AS holders, peers
FROM held
JOIN (SELECT department, job_title, count(*) AS peers FROM active GROUP BY ALL)
    USING (department, job_title)
QUALIFY 10 * holders <= peers
