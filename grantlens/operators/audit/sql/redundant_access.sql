-- Several entitlements of one application in one person's hands.
SELECT employee_id, app_id, count(*) AS entitlements,
    count(DISTINCT entitlement_name) AS distinct_names,
    max(entitlement_id) FILTER (place = 1) AS keep_entitlement_id,
    max(last_used_date) AS last_used_date,
    list_sort(list(entitlement_id) FILTER (place > 1)) AS other_entitlement_ids
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id, app_id ORDER BY last_used_date DESC NULLS LAST, entitlement_id) AS place
    FROM assignment JOIN entitlements USING (entitlement_id)
)
GROUP BY ALL
HAVING count(*) > 1
