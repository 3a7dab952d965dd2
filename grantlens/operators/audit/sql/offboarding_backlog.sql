-- Leavers by department and month, with the running number who still hold access.
SELECT *,
    sum(leavers_with_access) OVER (
        PARTITION BY department ORDER BY leave_month = 'unknown', leave_month)::BIGINT AS backlog
FROM (
    SELECT department, coalesce(left(leave_date::VARCHAR, 7), 'unknown') AS leave_month,
        count(DISTINCT employee_id) AS leavers,
        count(DISTINCT employee_id) FILTER (entitlement_id IS NOT NULL) AS leavers_with_access,
        count(entitlement_id) AS assignments
    FROM person LEFT JOIN assignment USING (employee_id)
    WHERE status = 'leaver'
    GROUP BY ALL
)
