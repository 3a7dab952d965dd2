-- Holders of two different entitlements that fit the two sides of a rule.
WITH
rule AS (
    SELECT * FROM conflicting_levels
    QUALIFY rule_id = min(rule_id) OVER (
        PARTITION BY list_sort([(app_id, level), (coalesce(other_app_id, app_id), other_level)]))
),
holding AS (
    SELECT employee_id, entitlement_id, app_id, regexp_replace(entitlement_name, '(?s)^.* - ', '') AS level
    FROM access_assignments JOIN entitlements USING (entitlement_id)
)
SELECT one.employee_id, rule_id,
    CASE WHEN rule.app_id IS NULL AND other_app_id IS NULL THEN one.app_id END AS within_app_id,
    list_sort(list(DISTINCT one.entitlement_id)) AS entitlement_ids,
    list_sort(list(DISTINCT other.entitlement_id)) AS other_entitlement_ids
FROM rule
JOIN holding AS one ON one.level = rule.level AND one.app_id = coalesce(rule.app_id, one.app_id)
JOIN holding AS other ON other.employee_id = one.employee_id AND other.entitlement_id <> one.entitlement_id
    AND other.level = other_level AND other.app_id = coalesce(other_app_id, one.app_id)
GROUP BY ALL
