-- An exported report gives back its summary.
SELECT * FROM summary
