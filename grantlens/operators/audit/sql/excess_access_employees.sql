-- Current staff whose number of assignments lies beyond their department's upper fence.
SELECT *,
    quantile_cont(assignments, 0.25) OVER (PARTITION BY department) AS q1,
    quantile_cont(assignments, 0.75) OVER (PARTITION BY department) AS q3
FROM (
    SELECT employee_id, department, count(entitlement_id) AS assignments
    FROM person LEFT JOIN assignment USING (employee_id)
    WHERE status IN ('active', 'mover')
    GROUP BY ALL
)
QUALIFY assignments > q3 + 1.5 * (q3 - q1)
