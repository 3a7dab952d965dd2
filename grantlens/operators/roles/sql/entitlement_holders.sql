-- The active holders of each name in each department.
SELECT department, entitlement_name, holders FROM coverage
