-- The place and size of each stored section of the report.
SELECT * FROM report_section
