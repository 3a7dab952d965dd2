-- Relations that the SQL definitions of the jobs share. Times are UTC without a zone.
WITH
person AS (
    SELECT * REPLACE (
        CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date >= '0001'
             THEN try_cast(hire_date AS DATE) END AS hire_date,
        CASE WHEN leave_date SIMILAR TO '\d{4}-\d\d-\d\d' AND leave_date >= '0001'
             THEN try_cast(leave_date AS DATE) END AS leave_date)
    FROM employees
),
application AS (
    SELECT * REPLACE (
        CASE WHEN onboarded_date SIMILAR TO '\d{4}-\d\d-\d\d' AND onboarded_date >= '0001'
             THEN try_cast(onboarded_date AS DATE) END AS onboarded_date)
    FROM applications
),
assignment AS (
    SELECT * REPLACE (
        CASE WHEN granted_date SIMILAR TO '\d{4}-\d\d-\d\d' AND granted_date >= '0001'
             THEN try_cast(granted_date AS DATE) END AS granted_date,
        CASE WHEN last_used_date SIMILAR TO '\d{4}-\d\d-\d\d' AND last_used_date >= '0001'
             THEN try_cast(last_used_date AS DATE) END AS last_used_date)
    FROM access_assignments
),
catalogue AS (
    SELECT entitlement_id, entitlement_name, app_id, app_name, owner_department, status AS app_status
    FROM entitlements JOIN applications USING (app_id)
),

-- Audits
detail AS (
    SELECT *, name AS employee_name, status AS employee_status,
        status = 'leaver' AS is_leaver,
        coalesce(DATE '2026-09-01' - last_used_date >= 180, false) AS is_dormant,
        status = 'mover' AND owner_department NOT IN (department, 'IT Ops') AS is_mover
    FROM assignment JOIN person USING (employee_id) JOIN catalogue USING (entitlement_id)
),
unused_application AS (
    SELECT app_id, app_name, owner_department, status AS app_status
    FROM applications
    WHERE app_id NOT IN (SELECT app_id FROM detail WHERE employee_status = 'active')
),
summary (metric, value, risk_level, description) AS (
    SELECT 'Total Employees', count(*), 'Info', 'Total employee headcount'
    FROM person
    UNION ALL
    SELECT 'Active Employees', count(*), 'Info', 'Currently employed staff'
    FROM person WHERE status = 'active'
    UNION ALL
    SELECT 'Leavers with Active Access', count(*), 'HIGH', 'Former employees holding access'
    FROM person SEMI JOIN assignment USING (employee_id) WHERE status = 'leaver'
    UNION ALL
    SELECT 'Dormant Access (180+ Days)', count(*), 'MEDIUM', 'Access accounts unused in 6+ months'
    FROM assignment WHERE DATE '2026-09-01' - last_used_date >= 180
    UNION ALL
    SELECT 'Unused Applications', count(*), 'LOW', 'Applications with zero active users'
    FROM unused_application
    UNION ALL
    SELECT 'Mover Privilege Creep Issues', count(*), 'MEDIUM', 'Movers retaining old department access'
    FROM detail WHERE is_mover
),

-- Roles
active AS (SELECT employee_id, department, job_title FROM employees WHERE status = 'active'),
held AS (
    SELECT DISTINCT employee_id, department, job_title, entitlement_name
    FROM active JOIN access_assignments USING (employee_id) JOIN entitlements USING (entitlement_id)
),
profile AS (
    SELECT employee_id, active.department,
        coalesce(list_sort(list(entitlement_name) FILTER (entitlement_name IS NOT NULL)), []) AS names
    FROM active LEFT JOIN held USING (employee_id)
    GROUP BY ALL
),
staffing AS (SELECT department, count(*) AS headcount FROM active GROUP BY ALL),
coverage AS (
    SELECT department, entitlement_name, count(*) AS holders, headcount
    FROM held JOIN staffing USING (department)
    GROUP BY ALL
),
role_name AS (SELECT * FROM coverage WHERE 10 * holders >= 7 * headcount),
department_role AS (
    SELECT department, headcount, list_sort(list(entitlement_name)) AS role FROM role_name GROUP BY ALL
),
name_holders AS (SELECT entitlement_name, count(*) AS holders FROM held GROUP BY ALL),
name_pair AS (
    SELECT one.entitlement_name AS if_name, other.entitlement_name AS then_name,
        count(*) AS both_holders, if_side.holders AS if_holders, then_side.holders AS then_holders
    FROM held AS one
    JOIN held AS other USING (employee_id)
    JOIN name_holders AS if_side ON if_side.entitlement_name = one.entitlement_name
    JOIN name_holders AS then_side ON then_side.entitlement_name = other.entitlement_name
    WHERE one.entitlement_name <> other.entitlement_name
    GROUP BY ALL
),
report_section (position, section, row_count) AS (
    SELECT 1, 'Summary', count(*) FROM summary
    UNION ALL SELECT 2, 'Leavers with Access', count(*) FROM detail WHERE is_leaver
    UNION ALL SELECT 3, 'Unused Access', count(*) FROM detail WHERE is_dormant
    UNION ALL SELECT 4, 'Cleanup Candidates', count(*) FROM unused_application
    UNION ALL SELECT 5, 'Mover Issues', count(*) FROM detail WHERE is_mover
    UNION ALL SELECT 6, 'Proposed Business Roles', count(*) FROM department_role
),

-- Feeds
usage_event AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM usage_events
),
successful_use AS (SELECT * FROM usage_event WHERE outcome = 'success' AND event_time IS NOT NULL),
access_change AS (
    SELECT DISTINCT change_id, employee_id, entitlement_id, change_type,
        make_timestamp(epoch_us(changed_at)) AS changed_at
    FROM access_changes
    WHERE change_type IN ('grant', 'revoke')
        AND employee_id IS NOT NULL AND entitlement_id IS NOT NULL AND changed_at IS NOT NULL
),
person_change AS (
    SELECT DISTINCT change_id, employee_id, name, department, job_title, status,
        CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date >= '0001'
             THEN try_cast(hire_date AS DATE) END AS hire_date,
        CASE WHEN leave_date SIMILAR TO '\d{4}-\d\d-\d\d' AND leave_date >= '0001'
             THEN try_cast(leave_date AS DATE) END AS leave_date,
        make_timestamp(epoch_us(changed_at)) AS changed_at
    FROM (SELECT * FROM employee_changes WHERE COLUMNS(* EXCLUDE (leave_date)) IS NOT NULL)
),
person_record AS (SELECT * FROM person UNION ALL BY NAME SELECT * FROM person_change),
access_record AS (
    SELECT employee_id, entitlement_id, 'grant' AS change_type FROM access_assignments
    UNION ALL BY NAME SELECT * FROM access_change
),
final_person AS (
    SELECT * FROM person_record
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
final_pair AS (
    SELECT employee_id, entitlement_id FROM access_record
    QUALIFY change_type = 'grant' AND row_number() OVER (
        PARTITION BY employee_id, entitlement_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
access_period AS (
    SELECT employee_id, entitlement_id, changed_at AS held_from, held_until, change_id
    FROM (
        SELECT *, lead(changed_at) OVER in_order AS held_until
        FROM (
            SELECT * FROM access_record
            QUALIFY change_type <> lag(change_type, 1, 'revoke') OVER (
                PARTITION BY employee_id, entitlement_id ORDER BY changed_at NULLS FIRST, change_id)
        )
        WINDOW in_order AS (
            PARTITION BY employee_id, entitlement_id ORDER BY changed_at NULLS FIRST, change_id)
    )
    WHERE change_type = 'grant'
),

-- The extract, as rows of one shape
staged_row (table_name, row_key, has_key, fields) AS (
    SELECT 'employees', concat(employee_id), employee_id IS NOT NULL, to_json(staged_employees)
    FROM staged_employees
    UNION ALL
    SELECT 'applications', concat(app_id), app_id IS NOT NULL, to_json(staged_applications)
    FROM staged_applications
    UNION ALL
    SELECT 'entitlements', concat(entitlement_id), entitlement_id IS NOT NULL,
        to_json(staged_entitlements)
    FROM staged_entitlements
    UNION ALL
    SELECT 'access_assignments', concat(employee_id, ':', entitlement_id),
        employee_id IS NOT NULL AND entitlement_id IS NOT NULL, to_json(staged_assignments)
    FROM staged_assignments
),
checked_row AS (
    SELECT *, [
        field FOR field IN json_keys(fields)
        IF json_type(fields, field) = 'NULL' AND field NOT IN ('leave_date', 'last_used_date')
    ] AS missing
    FROM staged_row
)
