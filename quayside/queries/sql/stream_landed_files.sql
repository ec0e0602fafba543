SELECT folder, count(DISTINCT file_path) AS n_files, count(indicator_country_date) AS n_rows,
       count(DISTINCT indicator_country_date) AS n_keys,
       count(value) FILTER (indicator_country_date IS NOT NULL) AS n_values,
       count(*) - count(indicator_country_date) AS n_quarantined
FROM checked_lines GROUP BY folder
