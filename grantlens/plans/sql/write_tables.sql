-- A stored copy gives back the typed assignments.
SELECT * FROM assignment
