-- Names connected by rules that hold both ways.
WITH RECURSIVE
link AS (
    SELECT if_name, then_name FROM name_pair
    WHERE both_holders >= 5 AND 10 * both_holders >= 7 * greatest(if_holders, then_holders)
),
reach (entitlement_name, reached) AS (
    SELECT if_name, if_name FROM link
    UNION
    SELECT entitlement_name, then_name FROM reach JOIN link ON reached = if_name
)
SELECT entitlement_name, min(reached) AS bundle, count(*) AS bundle_size, holders
FROM reach JOIN name_holders USING (entitlement_name)
GROUP BY ALL
