-- The entitlements as they are.
SELECT * FROM entitlements
