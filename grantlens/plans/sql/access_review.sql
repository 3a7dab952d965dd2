-- The size of each section of the report.
SELECT section, row_count FROM report_section
