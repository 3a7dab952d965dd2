-- Each assignment's latest use, in the snapshot or in the feed.
SELECT employee_id, entitlement_id, latest AS last_used_date,
    coalesce(DATE '2026-12-01' - latest >= 180, false) AS is_dormant
FROM (
    SELECT employee_id, entitlement_id, greatest(max(last_used_date), max(event_time)::DATE) AS latest
    FROM assignment LEFT JOIN successful_use USING (employee_id, entitlement_id)
    GROUP BY ALL
)
