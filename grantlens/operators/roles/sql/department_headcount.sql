-- The active staff of each department.
SELECT department, headcount AS total_employees FROM staffing
