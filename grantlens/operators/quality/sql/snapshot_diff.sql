-- The snapshot and the cleaned extract compared key by key, with each row's values as JSON.
WITH
earlier (table_name, row_key, old) AS (
    SELECT 'employees', concat(employee_id), to_json(person) FROM person
    UNION ALL SELECT 'applications', concat(app_id), to_json(application) FROM application
    UNION ALL SELECT 'entitlements', concat(entitlement_id), to_json(entitlements) FROM entitlements
    UNION ALL SELECT 'access_assignments', concat(employee_id, ':', entitlement_id), to_json(assignment) FROM assignment
),
later AS (
    SELECT table_name, row_key, true AS delivered,
        CASE WHEN count(DISTINCT fields) FILTER (missing = []) = 1 THEN any_value(fields) FILTER (missing = []) END AS new
    FROM checked_row WHERE has_key GROUP BY table_name, row_key
),
differing AS (
    SELECT table_name, row_key, list_sort(list(field)) AS fields
    FROM (SELECT *, unnest(json_keys(new)) AS field FROM earlier JOIN later USING (table_name, row_key))
    WHERE (old ->> field) IS DISTINCT FROM CASE
        WHEN NOT ends_with(field, '_date') THEN new ->> field
        WHEN (new ->> field) SIMILAR TO '\d{4}-\d\d-\d\d' AND (new ->> field) >= '0001'
        THEN try_cast(new ->> field AS DATE)::VARCHAR END
    GROUP BY ALL
)
SELECT table_name, row_key,
    CASE WHEN delivered AND new IS NULL THEN 'rejected' WHEN old IS NULL THEN 'added'
         WHEN new IS NULL THEN 'removed' WHEN fields IS NOT NULL THEN 'updated' END AS change_type,
    coalesce(fields, []) AS changed_columns
FROM earlier FULL JOIN later USING (table_name, row_key) LEFT JOIN differing USING (table_name, row_key)
WHERE change_type IS NOT NULL
