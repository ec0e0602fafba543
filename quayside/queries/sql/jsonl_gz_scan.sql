SELECT folder, file_path, row_number() OVER (PARTITION BY folder, file_path ORDER BY line_id) AS line_no,
       indicator_country_date,
       CASE WHEN line IS NULL THEN 'malformed' WHEN indicator_country_date IS NULL THEN 'keyless' END AS problem
FROM checked_lines
