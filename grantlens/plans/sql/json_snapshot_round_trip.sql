-- JSON files give back the typed assignments.
SELECT * FROM assignment
