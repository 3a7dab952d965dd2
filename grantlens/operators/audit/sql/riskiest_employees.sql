-- The ten people with the most findings in each department.
SELECT department,
    row_number() OVER (
        PARTITION BY department ORDER BY high_findings DESC, medium_findings DESC, employee_id
    )::INTEGER AS position,
    employee_id, high_findings, medium_findings
FROM (
    SELECT department, employee_id, count(*) FILTER (is_leaver) AS high_findings,
        count(*) FILTER (is_dormant) + count(*) FILTER (is_mover) AS medium_findings
    FROM detail
    GROUP BY ALL
)
WHERE high_findings + medium_findings > 0
QUALIFY position <= 10
