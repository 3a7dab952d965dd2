-- What each dormancy limit would take away.
WITH
limits AS (SELECT unnest([30, 60, 90, 180, 270, 365]) AS min_days),
losses AS (
    SELECT min_days, employee_id, count(*) AS total,
        count(*) FILTER (DATE '2026-09-01' - last_used_date >= min_days) AS lost
    FROM (SELECT *, unnest((SELECT list(min_days) FROM limits)) AS min_days FROM assignment)
    GROUP BY ALL
)
SELECT min_days, coalesce(sum(lost), 0)::BIGINT AS assignments,
    count(*) FILTER (lost > 0) AS employees, count(*) FILTER (lost = total) AS employees_losing_all
FROM limits LEFT JOIN losses USING (min_days)
GROUP BY ALL
