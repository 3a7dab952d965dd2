-- Holders of both an acting and a checking level in one application.
SELECT employee_id, app_id,
    list_sort(list_intersect(levels, ['Administrator', 'Editor', 'Operator'])) AS acting_levels,
    list_sort(list_intersect(levels, ['Approver', 'auditor'])) AS checking_levels
FROM (
    SELECT employee_id, app_id, list(regexp_replace(entitlement_name, '(?s)^.* - ', '')) AS levels
    FROM access_assignments JOIN entitlements USING (entitlement_id)
    GROUP BY ALL
)
WHERE len(acting_levels) > 0 AND len(checking_levels) > 0
