-- Every required value that a row of the extract lacks.
SELECT table_name, row_key, unnest(missing) AS column_name FROM checked_row
