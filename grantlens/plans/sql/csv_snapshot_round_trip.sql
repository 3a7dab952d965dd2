-- CSV files give back the typed employees.
SELECT * FROM person
