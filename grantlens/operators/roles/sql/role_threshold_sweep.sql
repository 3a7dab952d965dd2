-- Each department's role at six thresholds.
WITH swept AS (
    SELECT department, threshold_pct, headcount,
        coalesce(list(entitlement_name) FILTER (100 * holders >= threshold_pct * headcount), []) AS role
    FROM (SELECT *, unnest([50, 60, 70, 80, 90, 100]) AS threshold_pct FROM staffing)
    LEFT JOIN coverage USING (department, headcount)
    GROUP BY ALL
)
SELECT department, threshold_pct, headcount, len(role) AS role_size,
    count(*) FILTER (len(role) > 0 AND list_has_all(names, role)) AS covered,
    sum(len(role) - len(list_intersect(names, role)))::BIGINT AS grants_needed
FROM swept JOIN profile USING (department)
GROUP BY ALL
