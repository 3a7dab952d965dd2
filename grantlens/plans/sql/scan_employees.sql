-- The employees, with unreadable dates as nulls.
SELECT * FROM person
