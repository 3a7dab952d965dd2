-- One row of the summary.
SELECT * FROM summary WHERE metric = 'Active Employees'
