-- The pairs with at least a thousandth of all delivered rows.
SELECT employee_id, entitlement_id, count(*) AS deliveries
FROM usage_events
WHERE employee_id IS NOT NULL AND entitlement_id IS NOT NULL
GROUP BY employee_id, entitlement_id
QUALIFY 1000 * deliveries >= sum(deliveries) OVER ()
