-- How each application is held and used.
SELECT *,
    assignments > 0 AND coalesce(DATE '2026-09-01' - last_used_date >= 180, true) AS is_idle
FROM (
    SELECT app_id,
        count(DISTINCT entitlement_id) AS entitlements,
        count(entitlement_id) FILTER (employee_id IS NULL) AS unheld_entitlements,
        count(employee_id) AS assignments,
        count(*) FILTER (DATE '2026-09-01' - last_used_date >= 180) AS dormant_assignments,
        max(last_used_date) AS last_used_date,
        count(DISTINCT employee_id) FILTER (person.status = 'active') AS active_holders,
        count(DISTINCT employee_id) FILTER (person.status = 'mover') AS mover_holders,
        count(DISTINCT employee_id) FILTER (person.status = 'leaver') AS leaver_holders
    FROM applications
    LEFT JOIN entitlements USING (app_id)
    LEFT JOIN assignment USING (entitlement_id)
    LEFT JOIN person USING (employee_id)
    GROUP BY app_id
)
