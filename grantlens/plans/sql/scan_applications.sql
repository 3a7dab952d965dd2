-- The applications, with unreadable dates as nulls.
SELECT * FROM application
