-- Each person's versions of department, title and status.
WITH
counted AS (
    SELECT * FROM person_record
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM counted
    QUALIFY [department, job_title, status] IS DISTINCT FROM lag([department, job_title, status])
        OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST)
)
SELECT employee_id, (row_number() OVER in_order)::INTEGER AS version, department, job_title, status,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST)
