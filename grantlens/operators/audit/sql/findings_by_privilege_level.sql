-- Findings by application owner and by the text after the last ' - ' in the entitlement's name.
SELECT owner_department, regexp_replace(entitlement_name, '(?s)^.* - ', '') AS level,
    count(*) AS assignments, count(DISTINCT employee_id) AS holders,
    count(*) FILTER (is_leaver) AS leaver_findings,
    count(*) FILTER (is_dormant) AS dormant_findings,
    count(*) FILTER (is_mover) AS mover_findings
FROM detail
GROUP BY ALL
