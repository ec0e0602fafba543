SELECT folder, file_path, count(*) AS n_lines, count(*) - count(line) AS n_malformed,
       count(line) - count(indicator_country_date) AS n_keyless, count(DISTINCT indicator_country_date) AS n_keys,
       min(line_no) FILTER (indicator_country_date IS NULL) AS first_bad_line
FROM (SELECT *, row_number() OVER (PARTITION BY folder, file_path ORDER BY line_id) AS line_no FROM checked_lines)
GROUP BY ALL
