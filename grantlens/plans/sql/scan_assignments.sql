-- The assignments, with unreadable dates as nulls.
SELECT * FROM assignment
