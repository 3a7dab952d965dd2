-- What becomes of every row of the extract.
WITH variants AS (
    SELECT table_name, count(*) AS copies, len(missing) > 0 AS is_incomplete,
        count(*) OVER (PARTITION BY table_name, row_key, len(missing) > 0) > 1 AS is_contested,
        len([
            text FOR text IN [fields ->> field FOR field IN json_keys(fields) IF suffix(field, '_date')]
            IF text IS NOT NULL AND NOT (
                text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL)
        ]) > 0 AS has_bad_date
    FROM checked_row
    GROUP BY table_name, row_key, fields, missing
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS rows_read,
    coalesce(sum(copies) FILTER (is_incomplete), 0)::BIGINT AS null_rows,
    coalesce(sum(copies - 1) FILTER (NOT is_incomplete), 0)::BIGINT AS copied_rows,
    count(*) FILTER (NOT is_incomplete AND is_contested) AS conflicting_rows,
    count(*) FILTER (NOT is_incomplete AND NOT is_contested) AS rows_loaded,
    count(*) FILTER (NOT is_incomplete AND NOT is_contested AND has_bad_date) AS bad_date_rows
FROM (SELECT unnest(['employees', 'applications', 'entitlements', 'access_assignments']) AS table_name)
LEFT JOIN variants USING (table_name)
GROUP BY ALL
