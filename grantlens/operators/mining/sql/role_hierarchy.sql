-- Shared profiles under the order of inclusion.
WITH RECURSIVE
shared AS (
    SELECT min(employee_id) AS role_id, count(*) AS employees, names
    FROM profile WHERE len(names) > 0 GROUP BY names HAVING count(*) >= 2
),
inherits AS (
    SELECT larger.role_id, smaller.role_id AS ancestor, smaller.names
    FROM shared AS larger
    JOIN shared AS smaller ON len(smaller.names) < len(larger.names) AND list_has_all(larger.names, smaller.names)
),
direct AS (
    SELECT role_id, ancestor FROM inherits
    EXCEPT SELECT near.role_id, far.ancestor FROM inherits AS near JOIN inherits AS far ON far.role_id = near.ancestor
),
chain (role_id, steps) AS (
    SELECT role_id, 0 FROM shared
    UNION SELECT direct.role_id, steps + 1 FROM chain JOIN direct ON direct.ancestor = chain.role_id
)
SELECT role_id, employees, coalesce(parents, []) AS inherits_from,
    [name FOR name IN names IF NOT coalesce(list_contains(inherited, name), false)] AS own_names, depth
FROM shared
JOIN (SELECT role_id, max(steps) AS depth FROM chain GROUP BY ALL) USING (role_id)
LEFT JOIN (SELECT role_id, list_sort(list(ancestor)) AS parents FROM direct GROUP BY ALL) USING (role_id)
LEFT JOIN (SELECT role_id, flatten(list(names)) AS inherited FROM inherits GROUP BY ALL) USING (role_id)
