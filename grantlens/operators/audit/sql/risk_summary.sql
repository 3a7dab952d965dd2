-- The six headline metrics.
SELECT * FROM summary
