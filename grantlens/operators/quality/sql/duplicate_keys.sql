-- Complete keys that several rows of the extract have.
SELECT table_name, row_key, count(*) AS row_count
FROM staged_row
WHERE has_key
GROUP BY ALL
HAVING count(*) > 1
