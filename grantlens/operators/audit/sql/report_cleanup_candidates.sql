-- The report's section on applications that could be removed.
SELECT * FROM unused_application
